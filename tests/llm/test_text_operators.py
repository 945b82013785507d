"""Corpus operators against plain-Python versions. All texts are made up for the tests."""

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from catalink.llm import languages
from catalink.llm.decontamination import covered_words, find_benchmark_matches, remove_contaminated
from catalink.llm.language_model import _tally, backoff_scores
from catalink.llm.languages import identify_languages, keep_recognised, learn_languages
from catalink.llm.licences import NOTICES, scan_licences, train
from catalink.llm.line_dedup import delete_repeated_lines, drop_repeated_lines
from catalink.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups
from catalink.llm.substring_dedup import remove_repeated_passages
from catalink.llm.token_counts import count_field_tokens

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, edited copies, shared passages and odd rows."""
    rng = random.Random(5)
    vocabulary = [a + b for a in ("ba", "Re", "ti", "ló", "shu", "x9") for b in ("", "n", "st", "ß", "ka")]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage = words(30)
    docs = [words(rng.choice((3, 20, 60, 200))) for _ in range(40)]
    docs += [words(15) + passage + words(15) for _ in range(10)]
    docs += [list(docs[3]), list(docs[3])]
    for source in docs[:12]:
        edited = list(source)
        edited[rng.randrange(len(edited))] = "edited"
        docs.append(edited)
    out = [rng.choice((" ", "\n", "  ")).join(d) for d in docs]
    return [*out, None, "", " \n\t ", "one", "one", "a " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators also use."""
    rows = [(i, t, "en", f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id string").repartition(5)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def test_decontamination(spark, docs, no_docs, texts):
    items = [" ".join(SPACED.findall(texts[45])[10:40]), "one", " ".join(SPACED.findall(texts[2])[:12]), None, "", "never seen here at all"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    windows = {}
    for item, text in enumerate(items):
        w = WORDS.findall(lower(text))
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).add(str(item))
    expected = {}
    for i, text in enumerate(texts):
        w, hit, found = WORDS.findall(lower(text)), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if here := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= here
        expected[i] = (len(w), len(hit), found)
    for block_bytes in (16 << 20, 150):  # one block of items, then several
        matches = find_benchmark_matches(docs, benchmark, block_bytes=block_bytes)
        got = matches.select("doc_id", "n_words", covered_words(matches["matches"]).alias("hit"), "matches").collect()
        assert {r.doc_id: (r.n_words, r.hit, {m["item"] for m in r.matches}) for r in got} == expected
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, x in expected.items() if not x[1]}
    assert find_benchmark_matches(no_docs, benchmark).count() == 0
    assert find_benchmark_matches(docs, benchmark.limit(0)).where("size(matches) > 0").count() == 0


def test_longest_match(spark):
    quoted = " ".join(f"w{k}" for k in range(25))
    docs = spark.createDataFrame([(None, f"before it {quoted} after"), (1, "x")], "doc_id long, text string")
    item = spark.createDataFrame([("q", f"intro {quoted}")], "item_id string, text string")
    match = find_benchmark_matches(docs, item).where("doc_id is null").first().matches
    assert [tuple(m) for m in match] == [(2, 25, "q", 1)]
    assert [r.doc_id for r in remove_contaminated(docs, item).collect()] == [1]


def test_passage_removal(docs, no_docs, texts):
    words, first = [SPACED.findall(t or "") for t in texts], {}
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for row in remove_repeated_passages(docs).collect():
        w, gone = words[row.doc_id], set()
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < row.doc_id:
                gone |= set(range(k, k + 13))
        assert row.n_words == len(w) and row.kept_text == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert {p for s in row.removed for p in range(s.start, s.end)} == gone
    assert remove_repeated_passages(no_docs).count() == 0


def test_near_duplicates(docs, no_docs, texts):
    for size in (2, 5):
        sets = []
        for text in texts:
            w = SPACED.findall(lower(text))
            sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
        group = list(range(len(sets)))
        for a, b in itertools.combinations(range(len(sets)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs, shingle_words=size).collect()}
        assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert keep_one_of_each_group(docs).count() == len(set(group))
    assert near_duplicate_groups(no_docs).count() == 0


def test_backoff_scores(docs, no_docs, texts):
    words = [SPACED.findall(lower(t)) for t in texts]
    counts, pairs = Counter(w for x in words for w in x), [Counter(zip(x, x[1:])) for x in words]
    total, everywhere = sum(counts.values()), sum(pairs, Counter())
    for options in ({}, {"frequent_words": 7}, {"frequent_words": 0}):  # most words are rare in the last two
        for row in backoff_scores(docs, frequent_bigrams=20, **options).collect():
            w = words[row.doc_id]
            score = math.log10(counts[w[0]] / total) if w else 0
            for (a, b), n in pairs[row.doc_id].items():
                others = everywhere[a, b] - n
                score += n * math.log10(others / counts[a] if others else 0.4 * counts[b] / total)
            assert row.n_words == len(w) and row.log_score == pytest.approx(score) and (row.score is None) == (not w)
    assert backoff_scores(no_docs).count() == 0


def test_unheard_words_score_low_among_many_words(spark):
    """Words found nowhere else predict nothing, however many different words the corpus has."""
    rng = random.Random(4)
    common = [f"c{k}" for k in range(50)]
    rows = [(k, " ".join(w for j in range(1000) for w in (rng.choice(common), f"r{k}x{j}", f"s{k}x{j}"))) for k in range(100)]
    rows += [(1000 + k, " ".join(rng.choices(common, k=200))) for k in range(5)]
    rows.append((2000, " ".join(f"junk{k}" for k in range(200))))
    scores = {r.doc_id: r.score for r in backoff_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert min(scores, key=scores.get) == 2000


def test_line_removal(spark, no_docs):
    long = "A line that is long enough to be a fingerprint all by itself, surely."
    run = [f"short {k}" for k in range(6)]
    rows = [
        (1, "\n".join(["one", long, *run, "two"])),
        (2, "\n".join(["three", *run, long, "short 1", "short 2", "four"])),
        (3, long),
        (4, None),
        (5, ""),
        (6, f"{long}\n{long}\nnew"),
        (None, long),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.row.doc_id: r.kept_text for r in delete_repeated_lines(docs).collect()}
    # Two short lines hold too few letters to go by themselves.
    assert got == {1: rows[0][1], 2: "three\nshort 1\nshort 2\nfour", 3: "", 4: None, 5: "", 6: "new", None: long}
    # Of documents 2, 3 and 6 hardly anything is their own.
    assert {r.doc_id for r in drop_repeated_lines(docs).collect()} == {1, 4, 5, None}
    assert {r.doc_id for r in drop_repeated_lines(docs, own_share=0).collect()} == {1, 2, 4, 5, 6, None}
    assert delete_repeated_lines(no_docs).count() == 0


def test_programs_keep_their_small_lines_and_lose_shared_notices(spark):
    notice = "Subscribe to our newsletter for weekly news and more."
    programs = [
        "int one(int a) {\n  if (a) {\n    first(a);\n  }\n\n  return 0;\n}\n",
        "int two(char *b) {\n  while (b) {\n    second(b);\n  }\n\n  return 0;\n}\n",
    ]
    texts = [*programs, f"Some words.\n{notice}\nOther words.", f"Quite another text.\n\n{notice}\n\nIts end."]
    got = {r.row.doc_id: r.kept_text for r in delete_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: texts[2], 3: "Quite another text.\n\n\nIts end."}


def test_line_removal_equals_a_comparison_of_all_places(spark):
    rng = random.Random(12)
    count = itertools.count()
    own = lambda: f"own {next(count)}"
    blocks = [[own() for _ in range(rng.randrange(5, 9))] for _ in range(6)]  # runs of short lines
    blocks += [[f"This shared line has letters enough, number {k}."] for k in range(6)]
    blocks += [["}", "", "]"], ["end"]]  # too few letters
    docs = [[line for _ in range(rng.randrange(1, 6)) for line in (own(), *rng.choice(blocks), own())] for _ in range(80)]

    places = {}
    for d, lines in enumerate(docs):
        for p, line in enumerate(lines):
            places.setdefault(line, []).append((d, p))
    letters = lambda lines: sum(c.isalnum() for line in lines for c in line)
    expected = []
    for d, lines in enumerate(docs):
        gone = set()
        for p, line in enumerate(lines):
            for e, q in places[line]:
                if (e, q) < (d, p) and (p == 0 or q == 0 or lines[p - 1] != docs[e][q - 1]):
                    size = next(k for k in itertools.count() if p + k >= len(lines) or q + k >= len(docs[e]) or lines[p + k] != docs[e][q + k])
                    if letters(lines[p : p + size]) >= 25:
                        gone |= set(range(p, p + size))
        expected.append("\n".join(line for p, line in enumerate(lines) if p not in gone))
    rows = spark.createDataFrame([(d, "\n".join(lines)) for d, lines in enumerate(docs)], "doc_id long, text string")
    got = {r.row.doc_id: r.kept_text for r in delete_repeated_lines(rows.repartition(5)).collect()}
    assert got == dict(enumerate(expected)) and sum(len(lines) for lines in docs) > sum(t.count("\n") + 1 for t in expected) + 100


def test_languages(spark, no_docs):
    """Two invented languages told apart on texts the model has not seen."""
    rng = random.Random(1)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))
    languages = {"aa": ["sto", "bre", "kun", "ig"], "bb": ["ela", "ño", "quí", "ra"]}
    rows = [(k, make(parts), lang) for lang, parts in languages.items() for k in range(40)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = [(lang, make(parts)) for lang, parts in languages.items() for _ in range(20)]
    odd = [("und", None), ("und", ""), ("und", "123 !?")]
    found = identify_languages(spark.createDataFrame(unseen + odd, "score string, text string"), model).collect()
    assert all(r.lang_pred == r.row.score and 0 <= r.score <= 1 for r in found) and len(found) == 43
    assert learn_languages(no_docs) is None
    assert keep_recognised(spark.createDataFrame(rows[:2], "doc_id long, text string, lang string"), model).count() == 2


def test_ngrams_are_looked_up_once_and_texts_do_not_mix(monkeypatch):
    """Texts scored together get what each gets alone, and each batch needs one lookup. The languages are made up."""
    rng = random.Random(8)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))
    made_up = {"aa": ["sto", "bre", "kun", "ig"], "bb": ["ela", "ño", "quí", "ra"]}
    rows = [(make(parts), lang) for lang, parts in made_up.items() for _ in range(40)]
    model = languages.fit(pa.array([text for text, _ in rows]), [lang for _, lang in rows])
    texts = ["", "s", None, "st", "sto", "", "stob", *[text for text, _ in rows[::9]], "ño", "x" * 9, "", "e", ""] * 20

    lookups = []
    columns_of = languages._columns_of
    monkeypatch.setattr(languages, "_columns_of", lambda *about: lookups.append(1) or columns_of(*about))
    predict = languages._predict(model)
    found = lambda some: pa.Table.from_batches(predict([pa.record_batch({"row": range(len(some)), "text": pa.array(some, pa.string())})])).to_pylist()
    together = found(texts)
    assert len(lookups) == 1
    for text, a in zip(texts, together):
        (b,) = found([text])
        assert (a["lang_pred"], a["resemblance"]) == (b["lang_pred"], b["resemblance"]) and a["score"] == pytest.approx(b["score"], abs=1e-5)
        assert (a["lang_pred"] == "und") == (text is None)


def test_languages_need_one_scan_and_one_pass_over_the_texts(spark, scratch):
    """Also if the result is filtered; texts that are null, empty or without letters keep their rows. The texts are made up."""
    rng = random.Random(9)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))
    rows = [(k, make(parts), lang) for lang, parts in (("aa", ["sto", "bre"]), ("bb", ["ela", "ño"])) for k in range(20)]
    rows += [(None, None, None), (1, None, "aa"), (2, "", "aa"), (3, "12 ?!", "bb"), (3, "12 ?!", "bb")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    model = learn_languages(docs)
    found = identify_languages(docs, model)
    for result in (found, found.where("score >= 0"), keep_recognised(docs, model)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1 and plan.count("MapInArrow") == 1
    key = lambda row: tuple(map(str, row))
    assert sorted((tuple(r.row) for r in found.collect()), key=key) == sorted(rows, key=key)
    unknown = [r for r in found.collect() if r.lang_pred == "und"]
    assert len(unknown) == 5 and all((r.score, r.resemblance) == (0, 0) for r in unknown)
    assert {(r.lang_pred, r.score, r.resemblance) for r in identify_languages(docs, None).collect()} == {("und", 0, 0)}


def test_foreign_and_junk_texts_are_dropped(spark, docs):
    """However many languages there are, a text in none of them goes. The languages are made up."""
    rng = random.Random(6)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    languages = {"aa": ["sto", "bre", "kun", "ig"], "bb": ["ela", "ño", "quí", "ra"], "cc": ["wum", "pof", "dji", "x"]}
    junk = ["Съешь же ещё этих мягких французских булок", "今天天气很好我们去公园散步", make("abcdefghijklmnopqrstuvwxyz"), make(["zly", "chw", "ość"])]
    for n in (1, 2, 3):
        known = list(languages)[:n]
        rows = [(make(languages[lang]), lang) for lang in known for _ in range(30)]
        model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
        own = [make(languages[lang]) for lang in known for _ in range(5)]
        kept = keep_recognised(spark.createDataFrame([(t,) for t in own + junk], "text string"), model)
        assert sorted(r.text for r in kept.collect()) == sorted(own)
    assert keep_recognised(docs, None).count() == docs.count()


def test_a_language_with_one_text_is_found(spark):
    rng = random.Random(7)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    rows = [(make(["sto", "bre", "kun", "ig"]), "aa") for _ in range(30)] + [(make(["жа", "ми", "ту"]), "zz")]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    found = identify_languages(spark.createDataFrame([(make(["жа", "ми", "ту"]),)], "text string"), model).first()
    assert found.lang_pred == "zz"


def test_token_counts(spark, docs, texts):
    vocabulary = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
    if not os.path.exists(vocabulary):
        pytest.skip("TOKENIZER_DIR holds no vocabulary")
    fields = spark.createDataFrame([("héllo wörld", None, "x"), ("", "日本語 text", "")], "a string, b string, c string")
    rows = [r.tokens for r in count_field_tokens(fields, ["a", "b", "c"], vocabulary).collect()]
    assert all(len(r) == 3 for r in rows) and rows[0][2] == 1 and rows[1][2] == 0 and rows[1][1] > 2


def test_licences(spark, docs):
    model = train(docs)
    notices = [(k, f"Some text.\n{notice}.") for k, (_, notice) in enumerate((f, n) for f, ns in NOTICES.items() for n in ns)]
    families = [f for f, ns in NOTICES.items() for _ in ns]
    rows = spark.createDataFrame([*notices, (900, "The general public has a right to software."), (901, None)], "doc_id long, text string")
    found = {r.doc_id: r.family for r in scan_licences(rows, model).collect()}
    assert found == dict(enumerate(families))


def test_wrapped_licence_headers(spark, docs):
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:"""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    marked = lambda text, marker: "\n".join(marker + line for line in text.split("\n"))
    texts = [bsd, f"A title\n\n{gpl}\n\nMore.", f"/*\n{marked(bsd, ' * ')}\n */\nint x;", f"# tool\n#\n{marked(gpl, '# ')}\n#\nimport os"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.family, r.paragraph) for r in scan_licences(rows, train(docs)).collect())
    assert found == [(0, "bsd", 0), (1, "gpl", 2), (2, "bsd", 1), (3, "gpl", 2)]


def test_licences_that_resemble_others(spark, docs):
    cases = {
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as\n"
        "published by the Free Software Foundation, either version 3 of the\nLicense, or (at your option) any later version.": ["agpl"],
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": ["cc-by-nd"],
        "The code is licensed under the Eclipse Public License, version 2.0.": ["epl"],
        "Copyright (c) 2020, The Authors.\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions are met:": ["bsd"],
        "A story.\nAll rights reserved.": ["proprietary"],
        "Licensed under the Mulan Permissive Software License, version 2.0.": [],
        "Licensed under the Apple Public Source License, Version 2.0": [],
        "SPDX-License-Identifier: NCSA": [],
        "She is licensed to drive under the supervision of a general.": [],
    }
    rows = spark.createDataFrame([*enumerate(cases), (20, None), (21, "")], "doc_id long, text string")
    rows = rows.selectExpr("*", "text as notice", "1 as copy", "2 as probability")
    model = train(docs)
    found = {}
    for row in scan_licences(rows.union(rows.where("doc_id = 0")), model).collect():
        found.setdefault(row.doc_id, []).append(row.family)
    assert found.pop(0) == ["agpl", "agpl"]  # the repeated row counts again
    assert found == {k: f for k, f in enumerate(cases.values()) if f and k}
    assert scan_licences(rows.limit(0), model).count() == 0
    assert train(docs.limit(0)).classifier


def test_section_tokens_equal_a_count_token_by_token(spark):
    import tiktoken

    from catalink.llm.token_counts import SPLIT_PATTERN, count_section_tokens, read_ranks

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoder = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rng = random.Random(3)
    parts = ["plain words", "naïve café", "数据库", "🙂🙂", " ", "\n", "", "don't", "x" * 30]
    rows = []
    for k in range(60):
        sections = [rng.choice(parts) for _ in range(rng.randrange(1, 9))]
        rows.append((k, "".join(sections), [len(x) for x in sections]))
    rows += [(60, None, [0, 3]), (61, "", []), (62, "text", None), (63, rows[0][1], rows[0][2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens array<int>")
    got = {r.row.doc_id: r.tokens for r in count_section_tokens(docs, F.col("text"), F.col("tokens"), path).collect()}
    for k, text, sizes in rows:
        ends = list(itertools.accumulate(len(x.encode()) for x in _cut(text or "", sizes or [])))
        want, begin = [0] * len(sizes or []), 0
        for token in encoder.encode_ordinary(text or ""):
            section = next((s for s, end in enumerate(ends) if begin < end), None)
            if section is not None:
                want[section] += 1
            begin += len(encoder.decode_single_token_bytes(token))
        assert got[k] == want, k
    assert count_section_tokens(docs.limit(0), F.col("text"), F.col("tokens"), path).count() == 0


def _cut(text, sizes):
    ends = list(itertools.accumulate(sizes))
    return [text[end - size : end] for end, size in zip(ends, sizes)]


def test_very_long_white_space_has_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([("a" + " " * 2_000_000 + "b",)], "text string")
    assert count_field_tokens(docs, ["text"], path).first().tokens[0] > 1000


def test_only_repeated_bigrams_are_counted_ahead():
    parts = [np.array([5, 7]), np.array([5, 9])]
    sent = pa.Table.from_batches(_tally(iter(parts), 4, least=2)).to_pydict()
    assert (sent["keys"], sent["counts"]) == ([[5]], [[2]])
