"""Tell the language of texts with string kernels.

The kernel of two texts counts the n-grams of two to four bytes that occur in both, however often,
divided by the root of how many each has (a blended-spectrum presence kernel). A Nyström
approximation replaces the kernel matrix by products with a few landmark texts, and one ridge
regression per language learns to tell it from the rest.

The n-grams that count are those of several landmarks. As the kernel is a product of presence
vectors over them, landmarks and regression fold into one weight per n-gram and language, and a
batch of texts is scored with a single matrix product.

The regressions only tell which language is closest. Whether a text is in that language at all shows in
the share of its longest n-grams that the landmarks of the language hold, compared with the same share
for landmarks held out one at a time. It does not depend on how many languages there are.

Only the model is fitted on a sample; every text is scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catalink.llm.words import LOWER, WORD_BYTE, text_slices
from catalink.sources.tables import read_table

NGRAM_BYTES = (2, 3, 4)
_SLOT_BITS = 20
#: Letters keep their lower-case byte; digits, punctuation and white space all become a space.
_LETTERS = np.where(WORD_BYTE & ~np.isin(np.arange(256), np.arange(48, 58)), LOWER, 32).astype(np.uint64)
UNKNOWN = "und"


def _columns_of(data: np.ndarray, offsets: np.ndarray, columns: np.ndarray) -> list[np.ndarray]:
    """The columns of the n-grams that begin at each byte, for each size; -1 if unknown or cut off by the end of the text.

    ``columns`` maps hash slots to columns or -1.
    """
    gram = code = _LETTERS[data]
    found = []
    for n in NGRAM_BYTES:
        gram = (gram[:-1] << np.uint64(8)) | code[n - 1 :]
        slot = ((gram + np.uint64(n << 8 * n)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)
        column = columns[slot.view(np.int64)]
        cut = (offsets[1:-1, None] - np.arange(1, n)).ravel()
        column[cut[(cut >= 0) & (cut < len(column))]] = -1
        found.append(column)
    return found


def _presence(grams: list[np.ndarray], offsets: np.ndarray, width: int) -> np.ndarray:
    """Which n-grams each text holds: texts x columns."""
    present = np.zeros((len(offsets) - 1, 1 + width), bool)  # the first column is for the unknown
    begin = np.repeat(np.arange(1, present.size + 1, 1 + width), np.diff(offsets))
    for column in grams:
        present.reshape(-1)[begin[: len(column)] + column] = True
    return present[:, 1:]


def _share_held(grams: list[np.ndarray], offsets: np.ndarray, held: np.ndarray, language: np.ndarray) -> np.ndarray:
    """Share of the longest n-grams of each text that its language holds (n-grams x languages); NaN for shorter texts."""
    column, length = grams[-1], np.diff(offsets)
    text = np.repeat(np.arange(len(length)), length)[: len(column)]
    known = held[column, language[text]] & (column >= 0)
    found, size = np.bincount(text[known], minlength=len(length)), np.maximum(0, length - NGRAM_BYTES[-1] + 1)
    return np.divide(found, size, out=np.full(len(length), np.nan), where=size > 0)


@dataclass
class LanguageModel:
    languages: list[str]
    columns: np.ndarray  # hash slot -> column of weights, or -1
    weights: np.ndarray  # n-grams x languages
    held: np.ndarray  # n-grams x languages: whether a landmark of the language holds the n-gram
    usual: np.ndarray  # share of its n-grams that a held-out text of each language finds there, or 0 if there was none

    def scores(self, grams: list[np.ndarray], offsets: np.ndarray) -> np.ndarray:
        """Ridge outputs (texts x languages): about 1 for the language of a text, -1 for others."""
        present = _presence(grams, offsets, len(self.weights))
        size = np.count_nonzero(present, axis=1, keepdims=True).astype(np.float32)
        # As float32 the matrix takes four times the memory, so many short texts are multiplied in parts.
        parts = np.array_split(present, len(present) // 256 + 1)
        return np.concatenate([part.astype(np.float32) @ self.weights for part in parts]) / np.sqrt(np.maximum(1, size))

    def resemblance(self, grams: list[np.ndarray], offsets: np.ndarray, language: np.ndarray) -> np.ndarray:
        """How much each text is like those of its language: 1 for a usual text, near 0 for other languages and junk.

        Texts too short to tell, and those of a language with a single landmark, count as 1.
        """
        share, usual = _share_held(grams, offsets, self.held, language), self.usual[language]
        told = ~np.isnan(share) & (usual > 0)
        return np.where(told, np.minimum(1, share / np.where(told, usual, 1)), 1.0)


def fit(texts: pa.Array, labels: list[str], landmarks_per_language: int = 48, shared_by: int = 3, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression on labelled texts, through the first texts of each language as landmarks."""
    languages = sorted(set(labels))
    label = np.array([languages.index(x) for x in labels])
    marks = np.concatenate([np.flatnonzero(label == k)[:landmarks_per_language] for k in range(len(languages))])

    def presence(column: pa.Array, columns: np.ndarray, width: int) -> np.ndarray:
        return np.concatenate([_presence(_columns_of(data, offsets, columns), offsets, width) for _, _, data, offsets in text_slices(column, 1 << 18)])

    slots = 1 << _SLOT_BITS
    seen = np.zeros((slots, len(languages)), np.uint16)
    for k in marks:
        seen[:, label[k]] += presence(texts.slice(int(k), 1), np.arange(slots), slots)[0]
    # A language with fewer landmarks keeps the n-grams that all of them hold.
    enough = np.minimum(shared_by, np.bincount(label[marks]))
    known = np.flatnonzero((seen.sum(axis=1) >= shared_by) | (seen >= enough).any(axis=1))
    columns = np.full(slots, -1, np.int32)
    columns[known] = np.arange(len(known))

    vectors = presence(texts, columns, len(known)).astype(np.float32)
    vectors /= np.sqrt(np.maximum(1, vectors.sum(axis=1, keepdims=True)))
    kernel = (vectors @ vectors[marks].T).astype(float)
    wanted = np.where(label[:, None] == np.arange(len(languages)), 1.0, -1.0)
    system = kernel.T @ kernel + ridge * len(labels) * kernel[marks] + 1e-9 * np.eye(len(marks))
    answers = np.linalg.solve(system, kernel.T @ wanted)

    # A landmark is held out by asking for n-grams that another landmark of its language holds too.
    seen = seen[known]
    held_out = [_share_held(_columns_of(d, o, columns), o, seen > 1, label[[k]])[0] for k in marks for _, _, d, o in text_slices(texts.slice(int(k), 1))]
    shares = [[x for k, x in zip(marks, held_out) if label[k] == n and not np.isnan(x)] for n in range(len(languages))]
    usual = np.array([np.median(x) if len(x) > 1 else 0.0 for x in shares])
    return LanguageModel(languages, columns, (vectors[marks].T @ answers).astype(np.float32), seen > 0, usual)


def _predict(model: LanguageModel):
    def predict(batches):
        names = np.array(model.languages, object)
        for batch in batches:
            best, score, alike = [names[:0]], [[]], [[]]
            for _, _, data, offsets in text_slices(batch["text"].drop_null(), 1 << 19):
                grams = _columns_of(data, offsets, model.columns)
                outputs = model.scores(grams, offsets)
                language = outputs.argmax(axis=1)
                best.append(names[language])
                alike.append(model.resemblance(grams, offsets, language))
                score.append(np.clip((outputs.max(axis=1) + 1) / 2, 0, 1) * alike[-1])
            # Texts without letters come as null.
            given = batch["text"].is_valid().to_numpy(zero_copy_only=False)
            place = pa.array(np.cumsum(given) - 1, mask=~given)
            yield pa.RecordBatch.from_pydict(
                {
                    "row": batch["row"],
                    "lang_pred": pa.array(np.concatenate(best), pa.string()).take(place).fill_null(UNKNOWN),
                    "score": pa.array(np.concatenate(score), pa.float64()).take(place).fill_null(0.0),
                    "resemblance": pa.array(np.concatenate(alike), pa.float64()).take(place).fill_null(0.0),
                }
            )

    return predict


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 400) -> LanguageModel | None:
    """Fit a model on up to ``per_language`` distinct texts of each language; None without labelled text.

    The texts with the smallest hashes are picked, so reruns pick the same. Only about twice as many
    as needed leave the tasks that read them, whatever the size of the corpus.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("hash"))
    rows = rows.where("lang is not null").where(F.col("text").rlike("\\p{L}"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).collect()
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], 2 * per_language / row["texts"])])
    near = rows.where(F.col("hash") / 2.0**64 + 0.5 <= share[F.col("lang")])
    distinct = near.groupBy("lang", "hash").agg(F.min("text").alias("text"))
    order = Window.partitionBy("lang").orderBy("hash")
    sample = distinct.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    table = sample.orderBy("lang", "place").select("text", "lang").toArrow()
    return fit(table["text"].combine_chunks(), table["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """(row, lang_pred, score, resemblance): every row of ``docs`` as a struct, its language and how sure that is, from 0 to 1.

    Texts that are null or hold no letter are ``und`` with score 0, and so is everything if there
    is no model. A text that resembles no learned language gets the closest one, a low resemblance and a low score.
    Only the text is used for the prediction.
    """
    readable = F.when(F.col(text_col).rlike("\\p{L}"), F.col(text_col))
    rows = docs.select(F.struct("*").alias("row"), readable.alias("text"))
    if model is None:
        return rows.select("row", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("resemblance"))
    schema = StructType([rows.schema["row"]]).add("lang_pred", "string").add("score", "double").add("resemblance", "double")
    return rows.mapInArrow(_predict(model), schema)


def keep_recognised(docs: DataFrame, model: LanguageModel | None, text_col: str = "text", min_resemblance: float = 0.5) -> DataFrame:
    """The documents in a language of the model, with all their columns; all documents if there is no model.

    Dropped are texts without letters and texts of which the closest language knows less than
    ``min_resemblance`` of what it knows of its own held-out texts.
    """
    if model is None:
        return docs
    found = identify_languages(docs, model, text_col)
    return found.where(F.col("lang_pred") != UNKNOWN).where(F.col("resemblance") >= min_resemblance).select("row.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen a third of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
