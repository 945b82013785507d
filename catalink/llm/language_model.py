"""Score documents with a stupid-backoff bigram model of the rest of the corpus.

The score of a word is the relative frequency of its bigram after the word before it, or 0.4 times
the word's own frequency if no other document holds the bigram. The occurrences in the document itself
do not count, so a text is scored by what the others say.

Every word counts as itself. The most frequent words, of which there is a fixed number, have numbers
and their counts are sent to all tasks; all others are rare, stand for themselves as hashes and hold
at most a tiny share of the text each. Every document's bigrams are sent to a partition where their
counts add up:

- A bigram of two frequent words goes by its own hash. The most frequent of these bigrams, again a fixed
  number, are counted first and scored in place: no partition ever receives a row per document for a
  bigram that most documents contain. They are chosen among those that a task meets repeatedly, and then
  counted in full.
- A bigram with a rare word goes to the partition of that word, or of both words. There all occurrences
  of the word meet, so its own count is known as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.llm.packed import bucket_count, bucket_of, groups, pack, unpack
from catalink.llm.words import NOT_SPACE, scramble, words_of
from catalink.sources.tables import read_table

BACKOFF = 0.4
_FLUSH = 1 << 21
_RUN_LOG2 = 12
_NO_ID = np.iinfo(np.int64).min
_COUNTS = "bucket int, keys array<long>, counts array<int>"


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[begin], np.add.reduceat(counts, begin) if len(keys) else counts


def _tally(parts: Iterator[np.ndarray], buckets: int, least: int = 1):
    """Count keys over many parts before they are sent on, packed by bucket, if they occur ``least`` times there."""
    waiting, size = [], 0
    for part in parts:
        waiting.append(part)
        size += len(part)
        if size > _FLUSH:
            yield _packed_counts(np.concatenate(waiting), buckets, least)
            waiting, size = [], 0
    if size:
        yield _packed_counts(np.concatenate(waiting), buckets, least)


def _packed_counts(keys: np.ndarray, buckets: int, least: int) -> pa.RecordBatch:
    keys, counts = _sum_by_key(keys, np.ones(len(keys), np.int64))
    keys, counts = keys[counts >= least], counts[counts >= least]
    return pa.RecordBatch.from_pydict(pack(_bucket(keys, buckets), buckets, keys=keys, counts=counts.astype(np.int32)))


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return bucket_of(scramble(keys.view(np.uint64)), buckets)


def _add_up(table: pa.Table) -> pa.Table:
    keys, counts = _sum_by_key(unpack(table["keys"]), unpack(table["counts"]))
    return pa.table({"key": keys, "n": counts})


def _most_frequent(tallies: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The ``limit`` most frequent keys in ascending order, their counts, and the sum of all counts."""
    counted = tallies.groupBy("bucket").applyInArrow(_add_up, "key long, n long").checkpoint()
    top = counted.orderBy(F.desc("n"), "key").limit(limit).toArrow()
    keys, counts = top["key"].to_numpy(), top["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], counts[order], counted.agg(F.sum("n")).first()[0] or 0


class _Vocabulary:
    """The frequent words, numbered from 0, with their counts, and the number of all words."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, total: int):
        self.hashes, self.counts, self.total = hashes, counts.astype(float), total
        self.start = len(hashes)  # stands before the first word of a text

    def code(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of frequent words, and a negative hash for each rare word."""
        place, known = _find(self.hashes, hashes)
        return np.where(known, place, hashes | _NO_ID)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted value in the ascending keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def _key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit number for each bigram."""
    return scramble(scramble(first.view(np.uint64)) + second.view(np.uint64)).view(np.int64)


@dataclass
class _Bigrams:
    """The distinct bigrams of each text of a slice. The first word of a text follows ``start``."""

    text: np.ndarray
    first: np.ndarray
    second: np.ndarray
    key: np.ndarray
    times: np.ndarray

    def where(self, chosen: np.ndarray) -> _Bigrams:
        return _Bigrams(self.text[chosen], self.first[chosen], self.second[chosen], self.key[chosen], self.times[chosen])


def _bigrams(vocabulary: _Vocabulary, batches) -> Iterator[tuple[np.ndarray, np.ndarray, _Bigrams]]:
    """For each slice: ids of its texts, their word counts, and their bigrams."""
    for batch in batches:
        ids = batch["id"].fill_null(_NO_ID).to_numpy()
        for row, end, words in words_of(batch["text"], NOT_SPACE, fold_case=True):
            second = vocabulary.code(words.hash.view(np.int64))
            first = np.append(vocabulary.start, second)[:-1]
            n_words = np.diff(words.first)
            first[words.first[:-1][n_words > 0]] = vocabulary.start
            key = _key(first, second)
            order = np.lexsort((key, words.text))
            text, ordered = words.text[order], key[order]
            new = np.ones(len(order), bool)
            new[1:] = (text[1:] != text[:-1]) | (ordered[1:] != ordered[:-1])
            begin = np.flatnonzero(new)
            at = order[begin]
            yield ids[row:end], n_words, _Bigrams(words.text[at], first[at], second[at], key[at], np.diff(np.append(begin, len(order))))


def _word_tallies(buckets: int):
    def tally(batches):
        parts = (w.hash.view(np.int64) for batch in batches for _, _, w in words_of(batch["text"], NOT_SPACE, fold_case=True))
        yield from _tally(parts, buckets)

    return tally


def _bigram_tallies(vocabulary, buckets: int):
    """Counts of the bigrams of two frequent words, without those that occur once among millions of words."""

    def tally(batches):
        words = vocabulary.value
        found = (b.where((b.first >= 0) & (b.first < words.start) & (b.second >= 0)) for _, _, b in _bigrams(words, batches))
        yield from _tally((np.repeat(b.key, b.times) for b in found), buckets, least=2)

    return tally


def _occurrences(vocabulary, keys):
    """How often a task meets each of the given bigrams, in runs of 2^12 keys."""

    def count(batches):
        wanted = keys.value
        counts = np.zeros(len(wanted), np.int64)
        for _, _, bigrams in _bigrams(vocabulary.value, batches):
            place, known = _find(wanted, bigrams.key)
            np.add.at(counts, place[known], bigrams.times[known])
        run = np.arange(len(wanted)) >> _RUN_LOG2
        yield pa.RecordBatch.from_pydict(pack(run, len(wanted), counts=counts.astype(np.int32)))

    return count


def _add_runs(table: pa.Table) -> pa.Table:
    counts = unpack(table["counts"]).reshape(len(table), -1).sum(axis=0)
    return pa.table({"place": (table["bucket"][0].as_py() << _RUN_LOG2) + np.arange(len(counts)), "n": counts})


def _count_in_full(rows: DataFrame, vocabulary, keys: np.ndarray) -> np.ndarray:
    """How often each of the given bigrams, in ascending order, occurs in all texts."""
    runs = rows.mapInArrow(_occurrences(vocabulary, rows.sparkSession.sparkContext.broadcast(keys)), "bucket int, counts array<int>")
    counted = runs.groupBy("bucket").applyInArrow(_add_runs, "place long, n long").toArrow()
    return counted.sort_by("place")["n"].to_numpy()


def _score_in_place(vocabulary, frequent):
    """Word counts, scores of frequent first words and of the most frequent bigrams, per document."""

    def score(batches):
        words, (keys, counts) = vocabulary.value, frequent.value
        for ids, n_words, bigrams in _bigrams(words, batches):
            total = np.zeros(len(ids))
            begin = bigrams.where((bigrams.first == words.start) & (bigrams.second >= 0))
            total[begin.text] = np.log10(words.counts[begin.second] / words.total)
            place, known = _find(keys, bigrams.key)
            found = bigrams.where(known)
            elsewhere = counts[place[known]] - found.times
            seen = np.maximum(elsewhere, 1) / words.counts[found.first]
            scores = np.log10(np.where(elsewhere > 0, seen, BACKOFF * words.counts[found.second] / words.total))
            np.add.at(total, found.text, found.times * scores)
            yield pa.RecordBatch.from_pydict({"id": pa.array(ids), "n_words": pa.array(n_words), "score": pa.array(total)})

    return score


def _send_bigrams(vocabulary, frequent, buckets: int):
    """All bigrams that are not scored in place, sent to where their counts and those of their rare words add up."""

    def send(batches):
        words, keys = vocabulary.value, frequent.value[0]
        for ids, _, bigrams in _bigrams(words, batches):
            in_place = _find(keys, bigrams.key)[1] | ((bigrams.first == words.start) & (bigrams.second >= 0))
            left = bigrams.where(~in_place)
            of_first, of_second = _bucket(left.first, buckets), _bucket(left.second, buckets)
            bucket = np.where(left.second < 0, of_second, np.where(left.first < 0, of_first, _bucket(left.key, buckets)))
            twice = np.flatnonzero((left.first < 0) & (left.second < 0) & (of_first != of_second))
            rows = np.append(np.arange(len(bucket)), twice)
            sent = left.where(rows)
            columns = {"docs": ids[sent.text], "first": sent.first, "second": sent.second, "times": sent.times.astype(np.int32)}
            yield pa.RecordBatch.from_pydict(pack(np.append(bucket, of_first[twice]), buckets, **columns))

    return send


def _score_together(vocabulary, buckets: int):
    """Scores of all bigrams of a bucket. If both words are rare, each one's bucket adds what needs its count."""

    def score(table: pa.Table) -> pa.Table:
        words, here = vocabulary.value, table["bucket"][0].as_py()
        docs, first, second, times = (unpack(table[c]) for c in ("docs", "first", "second", "times"))
        order, begin, run = groups(_key(first, second))
        elsewhere = np.empty(len(order), np.int64)
        elsewhere[order] = np.add.reduceat(times[order], begin)[run]
        elsewhere -= times

        # Every occurrence of a rare word is the second of a bigram, if only after the start of the text.
        own = (second < 0) & (_bucket(second, buckets) == here)
        rare, counts = _sum_by_key(second[own], times[own])

        def count(word: np.ndarray) -> np.ndarray:
            """How often each word occurs; 0 if another bucket knows."""
            result = np.zeros(len(word))
            known = (word >= 0) & (word < words.start)
            result[known] = words.counts[word[known]]
            place, found = _find(rare, word)
            result[found] = counts[place[found]]
            return result

        begins = first == words.start
        seen = (elsewhere > 0) & ~begins
        basis = count(np.where(seen, first, second))
        counted = basis > 0
        seen, basis = seen[counted], basis[counted]
        backoff = np.where(begins[counted], 1.0, BACKOFF) * basis / words.total
        scores = times[counted] * np.log10(np.where(seen, np.maximum(elsewhere[counted], 1) / basis, backoff))
        docs, scores = _sum_by_key(docs[counted], scores)
        return pa.table(pack(_bucket(docs, buckets), buckets, docs=docs, scores=scores))

    return score


def _sum_scores(table: pa.Table) -> pa.Table:
    scores = np.concatenate([chunk.flatten().to_numpy() for chunk in table["scores"].chunks])
    docs, scores = _sum_by_key(unpack(table["docs"]), scores)
    return pa.table({"id": docs, "n_words": np.zeros(len(docs), np.int64), "score": scores})


def backoff_scores(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent_words: int = 1 << 16, frequent_bigrams: int = 1 << 18
) -> DataFrame:
    """One row per document: (id, n_words, log_score, score).

    log_score sums the base-10 logarithms of the scores of all words, score is their mean; it is null for
    null and wordless texts. The first word is scored by its frequency. Words are runs of anything but
    ASCII white space, A-Z lower-cased. Rows that share an id, or have none, are summed into one row,
    each scored on its own. Other columns are ignored. Ids are integers. ``frequent_words`` and
    ``frequent_bigrams`` shape the work, not the result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    buckets = bucket_count(rows)
    vocabulary = spark.sparkContext.broadcast(_Vocabulary(*_most_frequent(rows.mapInArrow(_word_tallies(buckets), _COUNTS), frequent_words)))
    tallies = rows.mapInArrow(_bigram_tallies(vocabulary, buckets), _COUNTS)
    keys = _most_frequent(tallies, frequent_bigrams)[0]
    frequent = spark.sparkContext.broadcast((keys, _count_in_full(rows, vocabulary, keys)))

    scored = "id long, n_words long, score double"
    sent = rows.mapInArrow(
        _send_bigrams(vocabulary, frequent, buckets), "bucket int, docs array<long>, first array<long>, second array<long>, times array<int>"
    )
    rare = sent.groupBy("bucket").applyInArrow(_score_together(vocabulary, buckets), "bucket int, docs array<long>, scores array<double>")
    rare = rare.groupBy("bucket").applyInArrow(_sum_scores, scored)
    total = rows.mapInArrow(_score_in_place(vocabulary, frequent), scored).union(rare)
    total = total.groupBy("id").agg(F.sum("n_words").alias("n_words"), F.sum("score").alias("log_score"))
    return total.select(
        F.when(F.col("id") != _NO_ID, F.col("id")).alias(id_col),
        "n_words",
        "log_score",
        F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("score"),
    )


def fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts the words of each document."""
    return backoff_scores(read_table(spark, tables_dir, "documents"))
