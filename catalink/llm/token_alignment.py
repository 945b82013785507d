"""Align the tokens of two tokenizers over the same texts.

Both tokenizers spell out the same bytes, so their tokens meet wherever one token of each ends at the same
byte. Between two such places lies a group: the fewest tokens of both sides that spell the same bytes. Tokens
of both sides that share bytes are linked, and a pair of token ids is worth more the more documents link it.

A task lays the texts of a slice end to end as Arrow columns: token lists are flattened, running sums of
token lengths give the place where each token ends, and a hash join on these places finds the links. Each
slice counts its links before Spark adds the counts up. To learn the corpus-wide counts, a slice asks once
for each different pair it holds, however often the pair occurs, so nothing is broadcast and nothing passes
through the Spark driver.
"""

from __future__ import annotations

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catalink import workspace
from catalink.llm.token_counts import SPLIT_PATTERN
from catalink.llm.words import list_array, text_slices
from catalink.sources.tables import read_table

#: Longer texts may hold runs of white space that the faster of the two byte-level encoders cannot split.
LONG_TEXT = 200_000
SLICE_BYTES = 512 << 10
#: Counts are looked up for 2^10 neighbouring documents at once.
SLICE_ROWS_LOG2 = 10
_loaded: dict[int, tuple] = {}


def _byte_alphabet() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in order for the characters from U+0100.
    """
    own = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = sorted(set(range(256)) - set(own))
    return {chr(b): b for b in own} | {chr(0x100 + k): b for k, b in enumerate(others)}


class ByteLevel:
    """A byte-level BPE tokenizer from a JSON file, without its special tokens."""

    def __init__(self, content: bytes):
        import tiktoken

        alphabet = _byte_alphabet()
        settings = json.loads(content)
        special = {token["content"] for token in settings["added_tokens"]}
        spelled = {bytes(alphabet[c] for c in token): k for token, k in settings["model"]["vocab"].items() if token not in special}
        self.tokens = [b""] * (max(spelled.values()) + 1)
        for token, k in spelled.items():
            self.tokens[k] = token
        self._fast = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=spelled, special_tokens={})
        self._content = content

    @cached_property
    def _any(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if len(text) > LONG_TEXT:
            return self._any.encode(" " + text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(" " + text)


class Pieces:
    """A sentence-piece tokenizer, which puts a space before the text itself."""

    def __init__(self, content: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        names = [self._model.id_to_piece(k) for k in range(self._model.get_piece_size())]
        self.tokens = [
            bytes([int(name[3:5], 16)]) if self._model.is_byte(k) else name.replace("▁", " ").encode()
            for k, name in enumerate(names)
        ]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


class Side:
    """The tokens of one tokenizer for all texts of a slice, as Arrow columns."""

    def __init__(self, tokenizer, texts: list[str], spelled: pa.Array):
        lists = pa.array([tokenizer.encode(t) if t else [] for t in texts], pa.list_(pa.int32()))
        right = pc.equal(_joined(spelled.take(lists.flatten()), lists.offsets.to_numpy()), pa.array([b" " + t.encode() for t in texts], pa.large_binary()))
        self.lists, self.right = lists, right

    def settle(self, keep: pa.Array, lengths: pa.Array) -> None:
        """Empty the lists outside ``keep`` and place the other tokens one after another."""
        lists = pc.if_else(keep, self.lists, pa.scalar([], self.lists.type))
        self.ids = lists.flatten()
        self.text = pc.list_parent_indices(lists)
        self.counts = pc.list_value_length(lists).to_numpy()
        self.ends = pc.cumulative_sum(lengths.take(self.ids))


def _joined(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Binary values joined into one for each run of them that ``offsets`` delimit."""
    places = np.frombuffer(values.buffers()[1], np.int64)[: len(values) + 1] if len(values) else np.zeros(1, np.int64)
    bounds = pa.py_buffer(np.ascontiguousarray(places[offsets]))
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, bounds, values.buffers()[2] or pa.py_buffer(b"")])


def _groups_as_text(a: Side, b: Side, a_ends: np.ndarray, b_ends: np.ndarray, names: pa.Array, b_names: int) -> pa.Array:
    """The groups of each text as 'a1,a2|b1;a3|b2,b3'.

    For every place at which a token ends, in order, ``a_ends`` and ``b_ends`` say whether one of A and of B does.
    """
    last = a_ends & b_ends
    group = np.cumsum(last) - last
    a_group, b_group = group[a_ends], group[b_ends]
    a_before, b_before = (np.append(0, np.cumsum(np.bincount(g))) for g in (a_group, b_group))
    order = np.empty(len(a_group) + len(b_group), np.int64)
    order[np.arange(len(a_group)) + b_before[a_group]] = 2 * a.ids.to_numpy().astype(np.int64) + last[a_ends]
    order[np.arange(len(b_group)) + a_before[b_group + 1]] = b_names + 2 * b.ids.to_numpy().astype(np.int64) + last[b_ends]
    texts = _joined(names.take(pa.array(order)), np.append(0, np.cumsum(a.counts + b.counts)))
    return pc.utf8_rtrim(texts.cast(pa.large_string()), ";").cast(pa.string())


def align_slice(texts: list[str], a_tokenizer, b_tokenizer, a_spelled: pa.Array, b_spelled: pa.Array, names: pa.Array) -> dict[str, pa.Array]:
    """Columns with one value per text: token and group counts, the groups, and the different links."""
    a, b = Side(a_tokenizer, texts, a_spelled), Side(b_tokenizer, texts, b_spelled)
    keep = pc.and_(a.right, b.right)
    a.settle(keep, pc.binary_length(a_spelled))
    b.settle(keep, pc.binary_length(b_spelled))
    left = pa.table({"end": a.ends, "a": a.ids, "text": a.text, "a_end": a.ends})
    met = left.join(pa.table({"end": b.ends, "b": b.ids, "b_end": b.ends}), "end", join_type="full outer", use_threads=False).sort_by("end")
    a_ends, b_ends = (pc.is_valid(met[c]).to_numpy() for c in ("a_end", "b_end"))
    # Every stretch between two ends belongs to the tokens of both sides that end next.
    of_text, of_a, of_b = (pc.fill_null_backward(met[c]).cast(pa.int64()) for c in ("text", "a", "b"))
    links = pa.table({"text": of_text, "link": pc.add(pc.multiply(of_a, 1 << 32), of_b)})
    times = links.group_by(["text", "link"], use_threads=False).aggregate([([], "count_all")]).sort_by([("text", "ascending"), ("link", "ascending")])
    n = len(texts)
    bounds = np.searchsorted(times["text"].to_numpy(), np.arange(n + 1))
    per_text = lambda places: np.bincount(places, minlength=n)
    return {
        "n_a": pa.array(a.counts.astype(np.int64)),
        "n_b": pa.array(b.counts.astype(np.int64)),
        "n_groups": pa.array(per_text(of_text.to_numpy()[a_ends & b_ends])),
        "n_links": pa.array(per_text(of_text.to_numpy())),
        "groups": _groups_as_text(a, b, a_ends, b_ends, names, 2 * len(a_spelled)),
        "links": list_array(times["link"].to_numpy(), bounds),
        "times": list_array(times["count_all"].to_numpy().astype(np.int32), bounds),
    }


def _load(files, key: int) -> tuple:
    """Both tokenizers, the bytes of their tokens and the written form of their ids, once per process."""
    if key not in _loaded:
        a, b = ByteLevel(files.value[0]), Pieces(files.value[1])
        names = [f"{k}{end}" for side, ends in ((a, ",|"), (b, ",;")) for k in range(len(side.tokens)) for end in ends]
        _loaded[key] = a, b, pa.array(a.tokens, pa.large_binary()), pa.array(b.tokens, pa.large_binary()), pa.array(names, pa.large_binary())
    return _loaded[key]


def _align(files, key: int):
    def align(batches):
        loaded = _load(files, key)
        for batch in batches:
            for start, end, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                texts = [data[i:j].tobytes().decode("utf-8", "replace") for i, j in zip(offsets[:-1], offsets[1:])]
                columns = align_slice(texts, *loaded)
                yield pa.RecordBatch.from_pydict({"row": batch["row"].slice(start, end - start)} | columns)

    return align


def align_tokens(docs: DataFrame, text, byte_level_file: str, piece_file: str) -> DataFrame:
    """(row, n_a, n_b, n_groups, n_links, groups, links, times), one row per row of ``docs``.

    A is the byte-level BPE in ``byte_level_file`` (JSON) applied to a space and the text, B the piece model in
    ``piece_file``, which adds that space. ``groups`` lists the ids as 'a1,a2|b1;a3|b2,b3'. ``links`` holds each
    different linked pair of ids once, as A's id times 2^32 plus B's, and ``times`` how often it occurs.
    Null and empty texts, and texts that either tokenizer does not spell back exactly, have no tokens: their
    counts are 0, ``groups`` is '' and the lists are empty. ``row`` holds all columns of ``docs``, so their
    names cannot clash. The driver must be able to read both files.
    """
    contents = [open(path, "rb").read() for path in (byte_level_file, piece_file)]
    files = docs.sparkSession.sparkContext.broadcast(contents)  # two vocabulary files, about 2 MB
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"))
    counts = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<int>"
    schema = StructType([rows.schema["row"], *StructType.fromDDL(counts)])
    return rows.mapInArrow(_align(files, id(files)), schema)


def _weigh(docs: pa.Table, known: pa.Table) -> pa.Table:
    """The documents of a slice, with the counts of their links added up from those of its different pairs."""
    docs, known = docs.combine_chunks(), known.sort_by("pair")
    links, times = (pc.list_flatten(docs[c]).to_numpy() for c in ("links", "times"))
    at = np.searchsorted(known["pair"].to_numpy(), links)
    ends = np.append(0, np.cumsum(pc.list_value_length(docs["links"]).to_numpy()))
    total = lambda values: pa.array(np.diff(np.append(0, np.cumsum(times * values.to_numpy()[at], dtype=np.int64))[ends]))
    return pa.table({"row": docs["row"], "n_best": total(known["best"].cast(pa.int64())), "support_sum": total(known["support"])})


def pair_support(pairs: DataFrame) -> DataFrame:
    """(pair, support, best) from partial counts (pair, docs): the documents that link each pair, and whether
    no other pair of the same A id has more. An A id has at most as many pairs as B has tokens."""
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("support"))
    highest = F.max("support").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "support", (F.col("support") == highest).alias("best"))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """(row, n_best, support_sum) for rows that hold (row, links, times).

    The support of a pair is the number of rows whose text links it. ``n_best`` counts the links whose support
    is the highest of their A id, ties included, ``support_sum`` adds up the support of all links. Rows without
    links get 0.
    """
    spark = aligned.sparkSession
    path = workspace.new_run_dir(spark, "token_links")
    # Written once, so that all who read a document find it in the same slice.
    numbered = aligned.select(F.shiftright(F.monotonically_increasing_id(), SLICE_ROWS_LOG2).alias("slice"), "row", "links", "times")
    numbered.write.parquet(f"{path}/docs")
    docs = spark.read.schema(numbered.schema).parquet(f"{path}/docs")
    held = docs.select("slice", F.explode("links").alias("pair")).groupBy("slice", "pair").agg(F.count(F.lit(1)).alias("docs"))
    held.write.parquet(f"{path}/pairs")
    pairs = spark.read.schema(held.schema).parquet(f"{path}/pairs")
    known = pairs.select("slice", "pair").join(pair_support(pairs.select("pair", "docs")), "pair")
    schema = StructType([docs.schema["row"]]).add("n_best", "long").add("support_sum", "long")
    return docs.groupBy("slice").cogroup(known.groupBy("slice")).applyInArrow(_weigh, schema)


def tokenizer_agreement(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer divide each document, and how usual their links are.

    ``tokenizers`` is the folder of the vocabulary files, by default the environment variable TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    texts = docs.select("doc_id", "text")
    aligned = align_tokens(texts, F.col("text"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    facts = aligned.select(F.struct("row.doc_id", "n_a", "n_b", "n_groups", "n_links", digest).alias("row"), "links", "times")
    weighed = weigh_links(facts)
    return weighed.select("row.doc_id", "row.n_a", "row.n_b", "row.n_groups", "row.n_links", "n_best", F.col("support_sum").alias("count_sum"), "row.groups_sha256")
