"""Group near-duplicate documents by min-max hashing of their word shingles.

A document is its set of distinct shingles (runs of ``shingle_words`` words). Under each random
permutation of the shingles both the smallest and the largest value are kept, so a signature
needs half the hash evaluations of plain MinHash. The signature is cut into bands, and sets that
agree in a whole band are candidates: with the default 40 bands of 6 values, two sets of
similarity 0.8 are missed with probability 5e-6, more similar ones far more rarely.

No bucket is expanded into pairs. Documents with equal sets are one candidate. In every bucket
each set is first compared with one hub, on the full sets. The hub is the set that meets most others
in all its buckets together: among edited copies that is the one closest to the original, which the
others resemble more than each other. Sets that are not connected to their hub by then are compared
with all others of the hub, except with sets that the triangle inequality of the Jaccard distance
rules out. This happens in blocks of bounded size, from which only links come back. So no link between
candidates is lost, and a bucket with thousands of copies costs one comparison for most of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from catalink import workspace
from catalink.llm.words import NOT_SPACE, Words, list_array, scramble, words_of
from catalink.operators.graph import linked_components
from catalink.sources.tables import read_table

BANDS, BAND_VALUES = 40, 6
BLOCK_SETS = 512


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted by text: (text, hash). A shorter text is one shingle."""
    at, hashes = words.windows(size)
    texts, hashes = [words.text[at]], [hashes]
    count = np.diff(words.first)
    for short in range(1, size):
        at, found = words.windows(short)
        whole = count[words.text[at]] == short
        texts.append(words.text[at][whole])
        hashes.append(found[whole])
    text, value = np.concatenate(texts), np.concatenate(hashes)
    order = np.argsort(value)
    order = order[np.argsort(text[order].astype(np.uint16) if len(count) <= 1 << 16 else text[order], kind="stable")]
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]


def min_max_bands(values: np.ndarray, begin: np.ndarray, bands: int = BANDS, band_values: int = BAND_VALUES) -> np.ndarray:
    """Band hashes (sets x bands) of the sets that start at ``begin`` in ``values``.

    Half of the bands hold minima, the other half maxima of the same permutations.
    """
    permutations = scramble(np.arange(1, -(-bands // 2) * band_values + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.zeros((bands, len(begin)), np.uint64)
    for k, factor in enumerate(permutations):
        permuted = values * factor
        for band, extreme in ((k // band_values * 2, np.minimum), (k // band_values * 2 + 1, np.maximum)):
            if band < bands:
                keys[band] = scramble(keys[band] + extreme.reduceat(permuted, begin) + np.uint64(band + 1))
    return keys.T


def _signatures(size: int):
    def sign(batches):
        for batch in batches:
            for row, end, words in words_of(batch["text"], NOT_SPACE, fold_case=True):
                text, value = shingle_sets(words, size)
                present, begin = np.unique(text, return_index=True)
                n = np.zeros(end - row, np.int64)
                n[present] = np.diff(np.append(begin, len(text)))
                prints = np.zeros((2, end - row), np.uint64)
                bands = np.zeros(0, np.uint64)
                if len(text):
                    for k in range(2):
                        prints[k, present] = np.add.reduceat(scramble(value + np.uint64(k + 1)), begin)
                    bands = min_max_bands(value, begin).ravel()
                bounds = np.cumsum(np.append(0, (n > 0) * BANDS))
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch["id"].slice(row, end - row),
                        "n_shingles": pa.array(n),
                        "print1": pa.array(prints[0].view(np.int64)),
                        "print2": pa.array(prints[1].view(np.int64)),
                        "bands": list_array(bands.view(np.int64), bounds),
                    }
                )

    return sign


def _full_sets(size: int):
    def sets(batches):
        for batch in batches:
            for row, end, words in words_of(batch["text"], NOT_SPACE, fold_case=True):
                text, value = shingle_sets(words, size)
                bounds = np.searchsorted(text, np.arange(end - row + 1))
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_pydict({"id": part["id"], "hubs": part["hubs"], "shingles": list_array(value.view(np.int64), bounds)})

    return sets


def _sets_by_hub(rows: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """Each pair of a hub and an id, with its other columns and the shingles of the id."""
    hubs = F.struct(*[c for c in pairs.columns if c != "id"])
    needed = pairs.groupBy("id").agg(F.collect_set(hubs).alias("hubs"))  # at most one hub per band
    schema = StructType([rows.schema["id"], needed.schema["hubs"]]).add("shingles", ArrayType(LongType()))
    sets = rows.join(needed, "id").select("id", "hubs", "text").mapInArrow(_full_sets(size), schema)
    return sets.select("id", "shingles", F.explode("hubs").alias("of")).select("id", "shingles", "of.*")


def _similarities(rows: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """(hub, id, shared, united) for each pair, counted on the full shingle sets."""
    sets = _sets_by_hub(rows, pairs.select("id", "hub").union(pairs.select("hub", "hub")), size)
    hubs = sets.where("id = hub").select("hub", F.col("shingles").alias("hub_shingles"))
    shared = F.size(F.array_intersect("shingles", "hub_shingles"))
    return (
        sets.where("id != hub")
        .join(hubs, "hub")
        .select("hub", "id", shared.alias("shared"), (F.size("shingles") + F.size("hub_shingles") - shared).alias("united"))
    )


def _incidence(lists: pa.Array, columns: np.ndarray) -> np.ndarray:
    """Which set holds which of the shingles in ``columns`` (sorted)."""
    values, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    place = np.minimum(np.searchsorted(columns, values), len(columns) - 1)
    held = columns[place] == values
    matrix = np.zeros((len(lists), len(columns)), np.float32)
    matrix[owner[held], place[held]] = 1
    return matrix


def _compare_blocks(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        sides = table["apart_side"].combine_chunks()
        apart, others = table.filter(sides), table.filter(pc.invert(sides))
        lists = [t["shingles"].combine_chunks() for t in (apart, others)]
        columns = np.intersect1d(*[x.flatten().to_numpy() for x in lists])
        shared = np.zeros((len(apart), len(others)))
        for k in range(0, len(columns), 1 << 13):
            part = columns[k : k + (1 << 13)]
            shared += _incidence(lists[0], part) @ _incidence(lists[1], part).T
        sizes = [np.diff(x.offsets.to_numpy()) for x in lists]
        united = sizes[0][:, None] + sizes[1][None] - shared
        groups = [t["group"].to_numpy() for t in (apart, others)]
        x, y = np.nonzero((100 * shared >= percent * united) & (groups[0][:, None] != groups[1][None]))
        return pa.table({"hub": others["id"].to_numpy()[y], "id": apart["id"].to_numpy()[x]})

    return compare


def _links_of_the_rest(rows: DataFrame, found: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame | None:
    """Links between sets that are apart from their hub and the other sets of that hub."""
    hub_groups = groups.select(F.col("node").alias("hub"), F.col("component").alias("hub_group"))
    placed = found.join(groups.withColumnRenamed("node", "id"), "id", "left").join(hub_groups, "hub", "left")
    placed = placed.select(
        "hub", "id", (1 - F.col("shared") / F.col("united")).alias("distance"), F.coalesce("component", "id").alias("group"),
        (F.coalesce("component", "id") != F.coalesce("hub_group", "hub")).alias("apart"),
    ).checkpoint()
    blocks = lambda n: F.ceil(n / BLOCK_SETS).cast("int")
    far = 1 - percent / 100 + 1e-9
    busy = placed.groupBy("hub").agg(
        blocks(F.count_if("apart")).alias("apart_blocks"),
        blocks(F.count(F.lit(1))).alias("blocks"),
        F.min(F.when(F.col("apart"), F.col("distance"))).alias("nearest"),
    )
    # A set can only be linked with one that is apart if their distances to the hub are close enough.
    todo = placed.join(busy.where("apart_blocks > 0 and blocks > 0"), "hub").where(F.col("apart") | (F.col("distance") >= F.col("nearest") - far)).checkpoint()
    if todo.isEmpty():
        return None
    sets = _sets_by_hub(rows, todo.select("id", "hub", "group", "apart", "apart_blocks", "blocks"), size)
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    apart = sets.where("apart").select("hub", "id", "group", "shingles", F.lit(True).alias("apart_side"), own("apart_blocks").alias("a"), each("blocks").alias("b"))
    others = sets.select("hub", "id", "group", "shingles", F.lit(False).alias("apart_side"), own("blocks").alias("b"), each("apart_blocks").alias("a"))
    return apart.unionByName(others).groupBy("hub", "a", "b").applyInArrow(_compare_blocks(percent), "hub long, id long").checkpoint()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: (id, n_shingles, component_id, kept).

    Documents are linked if their shingle sets share at least ``percent`` percent of their union.
    component_id is the smallest id that links reach, kept is true for that document. Words are
    runs of anything but ASCII white space, A-Z lower-cased; a text of fewer than ``shingle_words``
    words is one shingle. Null and wordless texts have no shingles and link with nothing. Rows with
    a null id get a null component and are kept; rows that share an id are one document in the links.
    Other columns are ignored. Ids are integers.
    """
    workspace.checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_shingles long, print1 long, print2 long, bands array<long>"
    signed = rows.mapInArrow(_signatures(shingle_words), schema).checkpoint()

    sets = signed.where("n_shingles > 0 and id is not null")
    firsts = sets.groupBy("print1", "print2").agg(F.min("id").alias("first"))
    members = sets.join(firsts, ["print1", "print2"])
    banded = members.where("id = first").select("id", F.explode("bands").alias("key"))
    sizes = banded.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = banded.join(sizes, "key").checkpoint()
    met = shared.groupBy("id").agg(F.struct(F.sum("size").alias("met"), (-F.col("id")).alias("order")).alias("rank"))
    hubs = shared.join(met, "id").groupBy("key").agg((-F.max("rank")["order"]).alias("hub"))
    shared = shared.join(hubs, "key").where("id != hub")

    found = _similarities(rows, shared.select("id", "hub").distinct(), shingle_words).checkpoint()
    links = found.where(F.expr(f"100L * shared >= {percent}L * united")).select("hub", "id")
    groups = linked_components(links).checkpoint()
    more = _links_of_the_rest(rows, found, groups, shingle_words, percent)
    if more is not None and not more.isEmpty():
        groups = linked_components(links.union(more))

    first_groups = groups.select(F.col("node").alias("first"), "component")
    placed = members.select("id", "n_shingles", "first").join(first_groups, "first", "left")
    placed = placed.select("id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    alone = signed.where("n_shingles = 0 or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return placed.union(alone).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", F.expr("id <=> component_id").alias("kept")
    )


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents without near duplicates of a smaller id, with all their columns."""
    dropped = near_duplicate_groups(docs, id_col, **options).where("not kept").select(F.col(id_col).alias("_id"))
    return docs.join(dropped, docs[id_col] == dropped["_id"], "left_anti")


def shingle_pair_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80% alike."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=2)
