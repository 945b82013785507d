"""Fingerprints by locally consistent parsing. All texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from catalink.llm.fingerprints import fingerprint_texts, likeness, phrase_names, toss_coins

RNG = random.Random(8)
WORDS = ["".join(RNG.choices("abcdefghijklmnopqrstuvwxyzéß数", k=RNG.randrange(2, 9))) for _ in range(3000)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


def names_by_level(texts):
    data = [t.encode() for t in texts]
    found = {}
    for level, of, names in phrase_names(np.frombuffer(b"".join(data), np.uint8), np.append(0, np.cumsum([len(d) for d in data]))):
        for text, name in zip(of.tolist(), names.tolist()):
            found.setdefault(text, {}).setdefault(level, []).append(name)
    return [found.get(k, {}) for k in range(len(texts))]


def plain_labels(names):
    for _ in range(4):
        before = [names[0] ^ 1, *names[:-1]]
        bits = [((a ^ b) & -(a ^ b)).bit_length() - 1 for a, b in zip(names, before)]
        names = [2 * bit + (a >> bit & 1) for a, bit in zip(names, bits)]
    return names


def test_coin_tossing_keeps_neighbours_apart():
    names = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64)
    starts = np.array([0, 1, 1700])
    labels = toss_coins(names, starts)
    assert labels.max() <= 5
    for begin, end in ((0, 1), (1, 1700), (1700, 5000)):
        part = labels[begin:end]
        assert (part[1:] != part[:-1]).all()
        assert part.tolist() == plain_labels([int(x) for x in names[begin:end]])


def test_a_passage_has_the_same_names_inside_wherever_it_stands():
    passage = prose(400)
    alone, *inside = names_by_level([passage, *(prose(n) + " " * n + passage + prose(7) for n in (0, 1, 5, 90))])
    for other in inside:
        for level in range(1, 6):
            own = alone[level]
            edge = 8  # phrases at both ends also depend on what stands beside the passage
            where = "\n".join(map(str, other[level]))
            assert "\n".join(map(str, own[edge:-edge])) in where


def test_parsing_ends_with_one_name_and_ignores_neighbours():
    texts = ["a", "ab", "aaaa" * 50_000, "", "abab" * 999, prose(3000), "ab"]
    together = names_by_level(texts)
    assert together == [names_by_level([t])[0] for t in texts]
    assert together[1] == together[6] and together[3] == {}
    assert all(len(levels[max(levels)]) == 1 for levels in together if levels)


def test_fingerprints_tell_edited_texts_from_others(spark):
    texts = [prose(RNG.choice((30, 200, 2000))) for _ in range(60)]
    edited = [t[: len(t) // 2] + prose(len(t) // 12) for t in texts]
    rows = [(k, a, b, "x") for k, (a, b) in enumerate(zip(texts, edited))]
    odd = [(100, None, "", "x"), (101, "", "y", "x"), (102, "same", "same", None), (102, "same", "same", None), (103, " " * 3_000_000, " " * 3_000_000, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, edited string, fingerprint string").repartition(3)
    first = fingerprint_texts(docs, F.col("text")).select("row.*", F.col("fingerprint").alias("own")).drop("fingerprint")
    both = fingerprint_texts(first, F.col("edited")).select("row.doc_id", "row.own", "fingerprint", likeness(F.col("row.own"), F.col("fingerprint")).alias("near"))
    got = {r.doc_id: r for r in both.collect()}
    assert both.count() == len(rows) + len(odd)
    assert all(0.1 < got[k].near < 0.7 for k in range(60))
    assert [got[k].near for k in (100, 101, 102, 103)] == [1.0, 0.0, 1.0, 1.0]
    assert all(len(r.fingerprint) == 256 for r in got.values()) and got[100].own == got[101].own

    pairs = both.where("doc_id < 60").select("doc_id", "own")
    others = pairs.select((F.col("doc_id") + 1).alias("doc_id"), F.col("own").alias("other"))
    assert pairs.join(others, "doc_id").agg(F.max(likeness(F.col("own"), F.col("other")))).first()[0] < 0.1


def test_likeness_estimates_the_share_of_common_phrases(spark):
    base = [prose(20) for _ in range(200)]
    texts = [" ".join(base[k : k + 100]) for k in range(0, 101, 10)]
    sets = [{n for level, names in levels.items() if level > 1 for n in names} for levels in names_by_level(texts)]
    prints = [r.fingerprint for r in fingerprint_texts(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), F.col("text")).collect()]
    rows = [(prints[0], p, len(sets[0] & s) / len(sets[0] | s)) for p, s in zip(prints, sets)]
    near = spark.createDataFrame(rows, "a string, b string, truth double").select(likeness(F.col("a"), F.col("b")).alias("near"), "truth")
    assert all(abs(r.near - r.truth) < 0.2 for r in near.collect())


def test_no_texts(spark):
    assert fingerprint_texts(spark.createDataFrame([], "text string"), F.col("text")).count() == 0
