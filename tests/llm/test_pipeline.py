"""All corpus stages together. All texts are made up for the test."""

import random

import corpus_pipeline


def test_stages_leave_one_whole_copy_and_no_fragments(spark, scratch):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(2000)]
    line = lambda: " ".join(rng.choices(words, k=10))
    notice = "This notice is part of many pages and goes from all but the first."
    pages = ["\n".join(line() for _ in range(20)) for _ in range(12)]
    leaked = line() + " " + line()
    changed = pages[0].replace(pages[0].split()[57], "edited", 1)
    texts = [*pages, pages[1], changed, f"{pages[2]}\n{leaked}", *("\n".join([line(), line(), notice, line()]) for _ in range(4)), None, ""]
    rows = [(k, t, "aa", f"s{k % 2}", len(t or ""), "kept", 7) for k, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, copies string, copy int"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == [*schema.replace(" long", "").replace(" string", "").replace(" int", "").split(", "), "copy_"]
    left = {r.doc_id: r.text for r in result.collect() if r.text}
    assert all(r.copies == "kept" and r.copy == 7 for r in result.collect())
    # 12 and 13 are copies, 14 quotes the benchmark; each source may leave out a few documents to meet its target.
    assert set(left) <= {*range(12), 15, 16, 17, 18} and len(left) > 8
    assert all(text == texts[k] for k, text in left.items() if k <= 15)
    assert all(notice not in left[k] and left[k].count("\n") == 2 for k in (16, 17, 18) if k in left)
