"""Aligned tokens of two tokenizers against a walk over both token lists. All texts are made up for the tests."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catalink.llm.token_alignment import ByteLevel, align_tokens, weigh_links


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["the", "Übung", "naïve", "数据", "run", "42", "x=1;", "é", "🙂", "don't", "<s>", "<|endoftext|>", "<0x0A>"]
    made = [rng.choice((" ", "  ", "\n", "\t")).join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(60)]
    return [*made, made[0], made[0], "a ▁ b", None, "", " ", "\x00", "a", "word " * 60_000, " " * 300_000]


def walk(a, b, a_bytes, b_bytes):
    """Groups as text and the occurrences of each linked pair, by stepping through both lists at once."""
    groups, links, i, j, ends = [[[], []]], Counter(), 0, 0, [len(a_bytes[a[0]]), len(b_bytes[b[0]])]
    while True:
        links[(a[i] << 32) + b[j]] += 1
        step_a, step_b = ends[0] <= ends[1], ends[1] <= ends[0]
        if step_a:
            groups[-1][0].append(str(a[i]))
            i += 1
        if step_b:
            groups[-1][1].append(str(b[j]))
            j += 1
        if i == len(a) and j == len(b):
            return ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups), links
        if step_a and step_b:
            groups.append([[], []])
        ends = [ends[0] + (len(a_bytes[a[i]]) if step_a else 0), ends[1] + (len(b_bytes[b[j]]) if step_b else 0)]


def test_alignment_equals_a_walk_over_both_lists(spark, files, texts):
    a_model, b_model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    a_bytes = ByteLevel(open(files[0], "rb").read()).tokens
    b_bytes = {k: bytes([int(b_model.id_to_piece(k)[3:5], 16)]) if b_model.is_byte(k) else b_model.id_to_piece(k).replace("▁", " ").encode() for k in range(32000)}
    expected, support = [], Counter()
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        spelled = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes[k] for k in a) != spelled or b"".join(b_bytes[k] for k in b) != spelled:
            expected.append((0, 0, 0, "", Counter()))
            continue
        groups, links = walk(a, b, a_bytes, b_bytes)
        expected.append((len(a), len(b), groups.count(";") + 1, groups, links))
        support.update(links.keys())
    assert sum(e[0] == 0 for e in expected) < 10  # most texts are spelled back exactly
    highest = Counter()
    for pair, n in support.items():
        highest[pair >> 32] = max(highest[pair >> 32], n)

    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    aligned = align_tokens(docs, F.col("text"), *files)
    got = {r.doc_id: r for r in aligned.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times").collect()}
    assert len(got) == len(texts)
    for k, (n_a, n_b, n_groups, groups, links) in enumerate(expected):
        row = got[k]
        assert (row.n_a, row.n_b, row.n_groups, row.groups) == (n_a, n_b, n_groups, groups), repr(texts[k])[:80]
        assert dict(zip(row.links, row.times)) == links and row.n_links == sum(links.values())
    weighed = {r.doc_id: (r.n_best, r.support_sum) for r in weigh_links(aligned).select("row.doc_id", "n_best", "support_sum").collect()}
    assert weighed == {
        k: (sum(n for p, n in e[4].items() if support[p] == highest[p >> 32]), sum(n * support[p] for p, n in e[4].items()))
        for k, e in enumerate(expected)
    }


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = align_tokens(docs, F.col("text"), *files)
    assert aligned.count() == 0 and weigh_links(aligned).count() == 0
    nothing = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [tuple(r) for r in weigh_links(align_tokens(nothing, F.col("text"), *files)).select("n_best", "support_sum").collect()] == [(0, 0)] * 2


def test_links_of_many_documents_are_weighed_in_bounded_slices(spark, files, scratch, monkeypatch):
    monkeypatch.setattr("catalink.workspace.new_run_dir", lambda *_: f"{scratch}/links")
    docs = spark.range(2500).coalesce(1).select("id", F.lit("the run").alias("text"))
    aligned = align_tokens(docs, F.col("text"), *files)
    n_links = aligned.first().n_links
    got = [tuple(r) for r in weigh_links(aligned).select("row.id", "n_best", "support_sum").collect()]
    assert sorted(got) == [(k, n_links, 2500 * n_links) for k in range(2500)]
    stored = spark.read.parquet(f"{scratch}/links/docs")
    assert stored.agg(F.max(F.size("links"))).first()[0] <= n_links and stored.groupBy("slice").count().agg(F.max("count")).first()[0] <= 1024
