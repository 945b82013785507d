"""Find benchmark items quoted in training documents, with suffix arrays over shards of the corpus.

Each task turns its documents into shards of about two megabytes and builds a suffix array of the
shard's words. Every suffix of every benchmark item is then located in it by binary search, word
by word, down to the length of a window (ten words, or the whole item if it is shorter). Located
windows that continue each other are joined into the longest verbatim matches.

Words that no item contains cannot take part in a match, so only stretches of known words as long
as the shortest window enter the suffix array. A document is judged whole within one task:
nothing is shuffled, and a passage quoted by a third of all documents costs no more than others.
The items are sent to the tasks in blocks of bounded size, one pass over the documents per block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.llm.words import WORD_BYTE, find_words, text_slices, words_of
from catalink.sources.tables import read_table

MATCHES = "array<struct<start:long,length:long,item:string,item_start:long>>"
_MATCH_FIELDS = [("start", pa.int64()), ("length", pa.int64()), ("item", pa.string()), ("item_start", pa.int64())]


@dataclass
class Suffixes:
    """The windows of a block of items as rows of word numbers; 0 pads windows of short items."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place here plus one
    windows: np.ndarray
    length: np.ndarray
    item: np.ndarray
    item_start: np.ndarray
    item_ids: np.ndarray


def item_suffixes(ids: pa.Array, texts: pa.Array, window: int) -> Suffixes:
    """All windows of the items: ``window`` consecutive words, or one shorter window per short item."""
    rows, lengths, items, starts = [], [], [], []
    hashes = [w for _, _, w in words_of(texts, WORD_BYTE, fold_case=True)]
    vocabulary = np.unique(np.concatenate([w.hash for w in hashes])) if hashes else np.zeros(0, np.uint64)
    item = 0
    for words in hashes:
        numbers = np.searchsorted(vocabulary, words.hash) + 1
        for a, b in zip(words.first, words.first[1:]):
            size = min(window, b - a)
            for at in range(a, b - size + 1) if size else ():
                rows.append(np.pad(numbers[at : at + size], (0, window - size)))
                lengths.append(size)
                items.append(item)
                starts.append(at - a)
            item += 1
    table = np.array(rows, np.int64).reshape(-1, window)
    names = np.array(ids.cast(pa.string()).to_pylist(), object)
    return Suffixes(vocabulary, table, np.array(lengths, int), np.array(items, int), np.array(starts, int), names)


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``tokens`` that begin with a word, ordered by their first ``depth`` words.

    Built by prefix doubling. 0 ends a suffix and sorts first.
    """
    rank, known = tokens.astype(np.int64), 1
    while known < depth:
        ahead = np.zeros_like(rank)
        ahead[:-known] = rank[known:]
        _, rank = np.unique(np.where(tokens > 0, rank * (rank.max() + 1) + ahead, 0), return_inverse=True)
        known *= 2
    order = np.argsort(rank, kind="stable")
    return order[tokens[order] > 0]


def _bound(tokens, suffixes, depth, word, low, high, after: bool) -> np.ndarray:
    """Binary search, for many ranges at once, for the first suffix whose word at ``depth`` is not below ``word``."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        found = tokens[suffixes[middle] + depth]
        below = found <= word[open_] if after else found < word[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
    return low


def locate(tokens: np.ndarray, query: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a window occurs in ``tokens``: (position, window number)."""
    width = query.windows.shape[1]
    tokens = np.concatenate([tokens, np.zeros(2 * width, np.int64)])
    suffixes = suffix_array(tokens, width)
    live = np.arange(len(query.windows))
    low, high = np.zeros(len(live), np.int64), np.full(len(live), len(suffixes), np.int64)
    for depth in range(width):
        need = query.length[live] > depth
        at, word = live[need], query.windows[live[need], depth]
        new_low = _bound(tokens, suffixes, depth, word, low[at], high[at], after=False)
        high[at] = _bound(tokens, suffixes, depth, word, new_low, high[at], after=True)
        low[at] = new_low
        live = live[low[live] < high[live]]
    count = high[live] - low[live]
    rank = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low[live], count)
    return suffixes[rank], np.repeat(live, count)


def _known_stretches(numbers: np.ndarray, shortest: int) -> np.ndarray:
    """Positions of stretches of non-zero numbers of at least ``shortest``, each with the 0 that ends it."""
    ends = np.flatnonzero(numbers == 0)
    starts = np.concatenate([[0], ends[:-1] + 1])
    keep = ends - starts >= shortest
    starts, sizes = starts[keep], (ends - starts + 1)[keep]
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)


def match_slice(data: np.ndarray, offsets: np.ndarray, query: Suffixes) -> tuple[np.ndarray, list[np.ndarray]]:
    """Word count of each text of a slice, and the longest matches: text, start, length, item, item start."""
    words = find_words(data, offsets, WORD_BYTE, fold_case=True)
    counts = np.diff(words.first)
    nothing = [np.zeros(0, np.int64)] * 5
    if not len(query.windows) or not len(words.hash):
        return counts, nothing
    place = np.minimum(np.searchsorted(query.vocabulary, words.hash), len(query.vocabulary) - 1)
    numbers = np.zeros(len(words.hash) + len(counts), np.int64)  # a 0 after each text
    slots = np.arange(len(words.hash)) + words.text
    numbers[slots] = np.where(query.vocabulary[place] == words.hash, place + 1, 0)
    kept = _known_stretches(numbers, int(query.length.min()))
    if not len(kept):
        return counts, nothing
    at, window = locate(numbers[kept], query)
    at, item, item_start, length = kept[at], query.item[window], query.item_start[window], query.length[window]
    # Windows of one item that start one word later in both texts continue the same match.
    order = np.lexsort((at, at - item_start, item))
    at, item, item_start, length = at[order], item[order], item_start[order], length[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(item) != 0) | (np.diff(at - item_start) != 0) | (np.diff(at) != 1)
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(at)) - 1
    text = np.searchsorted(words.first + np.arange(len(words.first)), at[begin], "right") - 1
    size = at[last] - at[begin] + length[begin] if len(begin) else begin
    order = np.argsort(text, kind="stable")
    found = [text, at[begin] - text - words.first[text], size, item[begin], item_start[begin]]
    return counts, [x[order] for x in found]


def _scan(query: Suffixes, keep_text: bool):
    def scan(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                counts, (text, start, length, item, item_start) = match_slice(data, offsets, query)
                fields = [start, length, query.item_ids[item] if len(item) else [], item_start]
                structs = pa.StructArray.from_arrays(
                    [pa.array(x, kind) for x, (_, kind) in zip(fields, _MATCH_FIELDS)], [n for n, _ in _MATCH_FIELDS]
                )
                bounds = np.searchsorted(text, np.arange(end - row + 1)).astype(np.int32)
                part = batch.slice(row, end - row)
                columns = {
                    "id": part["id"],
                    "n_words": pa.array(counts, pa.int64()),
                    "found": pa.ListArray.from_arrays(pa.array(bounds), structs),
                    "before": part["before"],
                }
                yield pa.RecordBatch.from_pydict(columns | ({"text": part["text"]} if keep_text else {}))

    return scan


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = 10,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """One row per document: (id, n_words, matches).

    matches lists the longest runs of words that a document shares with an item and that hold a
    whole window, each with its word position and length and the item and position it comes from.
    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. Documents with
    null or wordless text have no words and no match; repeated documents each get their row; null
    item ids are kept as null in the matches; an empty benchmark matches nothing. Other columns
    are ignored.

    ``block_bytes`` bounds the text of the items sent to the tasks at a time.
    """
    items = benchmark.select(F.col(item_col).alias("id"), F.col("text").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-2 * total // block_bytes))
    found = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.array().cast(MATCHES).alias("before")
    )
    id_type = found.schema["id"].dataType.simpleString()
    for k in range(blocks):
        block = items if blocks == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)
        table = block.toArrow()
        query = item_suffixes(table["id"].combine_chunks(), table["text"].combine_chunks(), window)
        more = k + 1 < blocks
        schema = f"id {id_type}, n_words long, found {MATCHES}, before {MATCHES}" + (", text string" if more else "")
        found = found.mapInArrow(_scan(query, more), schema)
        found = found.select("id", "n_words", F.concat("before", "found").alias("before"), *["text"] * more)
    return found.select(F.col("id").alias(id_col), "n_words", F.col("before").alias("matches"))


def covered_words(matches: F.Column) -> F.Column:
    """Number of words of a document that lie in at least one match."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))

    def add(so_far, match):
        end = match["start"] + match["length"]
        new = F.greatest(F.lit(0), end - F.greatest(match["start"], so_far["end"]))
        return F.struct((so_far["words"] + new).alias("words"), F.greatest(so_far["end"], end).alias("end"))

    return F.aggregate(F.array_sort(matches), start, add, lambda x: x["words"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that quote no benchmark item, with all their columns.

    Takes the options of ``find_benchmark_matches``. Documents are judged by id: rows that share
    an id go together, and rows with a null id are judged by their own text.
    """
    id_col = options.pop("id_col", "doc_id")
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row"), F.col(options.pop("text_col", "text")).alias("text"))
    hits = find_benchmark_matches(rows, benchmark, id_col="id", **options).where(F.size("matches") > 0)
    known = rows.where("id is not null").join(hits.select("id").distinct(), "id", "left_anti").select("row.*")
    if not docs.schema[id_col].nullable:
        return known
    unnamed = rows.where("id is null").withColumn("id", F.col("row"))
    judged = find_benchmark_matches(unnamed, benchmark, id_col="id", **options).where(F.size("matches") == 0)
    return known.union(judged.select("id.*"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents quote benchmark items, how many of their words, and from which items."""
    found = find_benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    n_hit = covered_words(F.col("matches"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        "matches",
    )
