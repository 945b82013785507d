"""Find licence notices in documents with a trained paragraph classifier.

A notice may stand on one line or be wrapped over several, also behind comment markers. Every line, and
every run of lines without a blank one that a notice can span, is a paragraph. It is turned into the
hashed counts of its words and word pairs. A multinomial logistic regression finds the likeliest licence
family. It is trained here on notices of each family and, as the unknown class, on paragraphs of the corpus
and notices of other licences. How far its output can be trusted is measured on notices, names and paragraphs
that it was not trained on. A paragraph is reported if the family is right with at least a given probability
and if it also holds most of the words and word pairs of a notice of that family.

Only Spark's own functions and Spark ML run on the documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink import workspace
from catalink.sources.tables import read_table

#: Usual wordings of short notices, by family.
NOTICES = {
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Released under the BSD License",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-nc-nd": [
        "Licensed under CC BY-NC-ND",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc0": ["Released into the public domain under CC0 1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work"],
    "epl": [
        "Licensed under the Eclipse Public License, version 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "proprietary": ["All rights reserved", "Copyright the authors. All rights reserved", "Unauthorized copying of this file is strictly prohibited"],
}
#: Names and SPDX identifiers of other licences, whose notices are of the unknown class.
OTHER_LICENCES = {
    "Academic Free License": "AFL-3.0",
    "Artistic License": "Artistic-2.0",
    "Boost Software License": "BSL-1.0",
    "Business Source License": "BUSL-1.1",
    "Common Development and Distribution License": "CDDL-1.0",
    "Common Public License": "CPL-1.0",
    "Elastic License": "Elastic-2.0",
    "European Union Public Licence": "EUPL-1.2",
    "IBM Public License": "IPL-1.0",
    "Microsoft Public License": "MS-PL",
    "Open Database License": "ODbL-1.0",
    "Open Software License": "OSL-3.0",
    "PHP License": "PHP-3.01",
    "PostgreSQL License": "PostgreSQL",
    "Python Software Foundation License": "PSF-2.0",
    "Server Side Public License": "SSPL-1.0",
    "SIL Open Font License": "OFL-1.1",
    "zlib License": "Zlib",
}
UNKNOWN = "unknown"


@dataclass(frozen=True)
class LicenceModel:
    """The classifier, and the line that turns the log-odds of its likeliest family into those of being right."""

    classifier: PipelineModel
    slope: float = 1.0
    intercept: float = 0.0

    def outputs(self, rows: DataFrame) -> DataFrame:
        """Add ``outputs``, what the classifier gives each family, in the order of their names."""
        classed = self.classifier.transform(rows)
        outputs = F.slice(vector_to_array("probability"), 2, len(NOTICES))
        return classed.select(*rows.columns, outputs.alias("outputs"))

    def least_output(self, probability: float) -> float:
        """The output from which on the likeliest family is right with at least ``probability``."""
        if not 0 < probability < 1:
            return float(probability)
        odds = (math.log(probability / (1 - probability)) - self.intercept) / self.slope
        return 1 / (1 + math.exp(-odds))

    def judge(self, outputs: str) -> tuple[Column, Column]:
        """The number of the likeliest family, from 1, and the probability that it is right."""
        best = F.array_max(outputs)
        right = 1 / (1 + F.exp(-(self.slope * _log_odds(best) + self.intercept)))
        return F.array_position(outputs, best).cast("int"), right


def _log_odds(p: Column) -> Column:
    return F.log(F.greatest(p, F.lit(1e-12)) / F.greatest(1 - p, F.lit(1e-12)))


def with_ngrams(rows: DataFrame, text_col: str) -> DataFrame:
    """Add ``ngrams``: lower-cased words (runs of letters and digits) and pairs of neighbouring words."""
    rows = rows.withColumn("words", F.regexp_extract_all(F.lower(text_col), F.lit("([\\p{L}\\p{N}]+)"), F.lit(1)))
    fewer = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("words", 1, fewer), F.slice("words", 2, fewer), lambda a, b: F.concat_ws(" ", a, b))
    return rows.withColumn("ngrams", F.concat("words", pairs)).drop("words")


def _labelled_notices() -> tuple[list[tuple[float, str]], list[tuple[float, str]]]:
    """(label, text) of notices to learn from, and of others, differently worded, to measure on."""
    learn, measure = [], []
    for label, family in enumerate(sorted(NOTICES), 1):
        for notice in NOTICES[family]:
            words = notice.split()
            shorter = words[:-1] if len(words) > 4 else words
            learn += [(float(label), " ".join(w)) for w in (words, shorter, ["This", "file:", *words], [*words, "See", "below."])]
            measure += [(float(label), " ".join(w)) for w in (["Copyright", "the", "authors.", *words], [*words, "or", "later,", "as", "stated."])]
    for k, (name, identifier) in enumerate(OTHER_LICENCES.items()):
        wordings = (
            f"Licensed under the {name}, Version 2.0",
            f"This work is licensed under the {name}",
            f"Released under the {name}",
            f"This program is made available under the terms of the {name}, version 1.0",
            f"SPDX-License-Identifier: {identifier}",
        )
        (measure if k % 3 == 2 else learn).extend((0.0, w) for w in wordings)
    return learn, measure


def _other_paragraphs(corpus: DataFrame, text_col: str, limit: int) -> DataFrame:
    """Up to ``limit`` distinct lines without the word licen[cs]e, copyright or rights, those with the smallest hashes.

    Only about twice as many leave the tasks that read them, whatever the size of the corpus.
    """
    lines = corpus.select(F.explode(F.split(text_col, "\n", -1)).alias("text")).where("length(text) > 0")
    lines = lines.where(~F.lower("text").rlike("licen[cs]e|copyright|rights")).withColumn("hash", F.xxhash64("text"))
    distinct = max(1, lines.agg(F.approx_count_distinct("hash")).first()[0])
    near = lines.where(F.col("hash") / 2.0**64 + 0.5 <= 2 * limit / distinct)
    return near.groupBy("hash").agg(F.min("text").alias("text")).orderBy("hash").limit(limit)


def train(corpus: DataFrame, text_col: str = "text", unknown_paragraphs: int = 2000, features: int = 1 << 14) -> LicenceModel:
    """Fit the classifier on notices and up to ``unknown_paragraphs`` paragraphs of the corpus, and calibrate it.

    A fifth of the paragraphs, a third of the other licences and other wordings of the notices are held out. On
    them a logistic regression learns how often the likeliest family is right, given the classifier's output.
    """
    spark = corpus.sparkSession
    workspace.checkpoint_root(spark)
    others = _other_paragraphs(corpus, text_col, unknown_paragraphs)
    others = others.select(F.lit(0.0).alias("label"), "text", (F.pmod("hash", F.lit(5)) == 0).alias("held_out"), F.lit(True).alias("corpus"))
    learn, measure = _labelled_notices()
    notices = [(label, text, False, False) for label, text in learn] + [(label, text, True, False) for label, text in measure]
    known = spark.createDataFrame(notices, "label double, text string, held_out boolean, corpus boolean")
    rows = with_ngrams(others.union(known), "text").drop("text").coalesce(1).checkpoint()

    seen = rows.where(~F.col("held_out"))
    weight = len(learn) / max(1, seen.where("corpus").count())
    counts = HashingTF(inputCol="ngrams", outputCol="counts", numFeatures=features, binary=True)
    model = LogisticRegression(featuresCol="counts", weightCol="weight", family="multinomial", regParam=1e-4, maxIter=25)
    weighted = seen.withColumn("weight", F.when(F.col("corpus"), weight).otherwise(1.0))
    raw = LicenceModel(Pipeline(stages=[counts, model]).fit(weighted))

    measured = raw.outputs(rows.where("held_out"))
    place, _ = raw.judge("outputs")
    odds = array_to_vector(F.array(_log_odds(F.array_max("outputs"))))
    measured = measured.select((place == F.col("label")).cast("double").alias("label"), odds.alias("features"))
    line = LogisticRegression(regParam=1e-3).fit(measured)
    return LicenceModel(raw.classifier, float(line.coefficients[0]), line.intercept)


def _similarity(found: Column) -> Column:
    """Share of the n-grams of the closest notice of each family that a paragraph holds, by family."""
    def closest(notices: list[str]) -> Column:
        known = [sorted(_ngrams_of(n)) for n in notices]
        return F.greatest(F.lit(0.0), *[F.size(F.array_intersect(found, F.array(*map(F.lit, k)))) / len(k) for k in known])

    return F.array(F.lit(0.0), *[closest(NOTICES[f]) for f in sorted(NOTICES)])


def _ngrams_of(notice: str) -> set[str]:
    words = "".join(c if c.isalnum() else " " for c in notice.lower()).split()
    return {*words, *map(" ".join, zip(words, words[1:]))}


def telling_words(min_similarity: float) -> list[str]:
    """Words of which a paragraph needs at least one to be similar enough to any notice.

    Words are added until the n-grams without them are too few: first long words that many notices
    share, then the rarer of the short ones.
    """
    notices = [_ngrams_of(n) for family in NOTICES.values() for n in family]
    words = {g for known in notices for g in known if " " not in g}
    shared = {w: sum(w in known for known in notices) for w in words}
    order = sorted(words, key=lambda w: (0, -shared[w], 0, w) if len(w) > 5 else (1, -len(w), shared[w], w))
    telling: set[str] = set()
    for known in notices:
        left = (w for w in order if w in known)
        while sum(not telling & set(g.split()) for g in known) >= min_similarity * len(known):
            telling.add(next(left))
    return sorted(telling)


def _paragraphs(docs: DataFrame, telling: str) -> DataFrame:
    """(id, copy, paragraph, lines, notice) of every run of lines that can hold a notice.

    ``copy`` tells rows with the same id apart. A run has a telling word and no blank line, comment markers
    aside. Its lines between the first and the last fit into the longest notice.
    """
    longest = max(len(n) for notices in NOTICES.values() for n in notices)
    rows = docs.where(F.lower("text").rlike(telling)).select("id", F.monotonically_increasing_id().alias("copy"), F.split("text", "\n", -1).alias("all"))
    rows = rows.select(
        "*",
        F.transform("all", lambda x: F.lower(x).rlike(telling)).alias("telling"),
        # Letters and digits of each line; markers and indentation do not count.
        F.transform("all", lambda x: F.length(F.regexp_replace(x, "[^\\p{L}\\p{N}]+", ""))).alias("sizes"),
    )
    rows = rows.select("*", F.posexplode("telling").alias("at", "tells")).where("tells")

    # How far a run may reach from a telling line: up to a blank line, or until the longest notice is exceeded.
    def reach(sizes: Column) -> Column:
        start = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("size"), F.lit(True).alias("open"))

        def step(state: Column, size: Column) -> Column:
            on = state["open"] & (size > 0) & (state["size"] <= longest)
            return F.struct((state["lines"] + on.cast("int")).alias("lines"), (state["size"] + size).alias("size"), on.alias("open"))

        return F.aggregate(sizes, start, step)["lines"]

    near = lambda start, count: F.slice("sizes", start, count)
    before = reach(F.reverse(near(F.greatest(F.lit(1), F.col("at") + 1 - longest), F.least(F.col("at"), F.lit(longest)))))
    after = reach(near(F.col("at") + 2, F.lit(longest)))
    rows = rows.select("*", before.alias("before"), after.alias("after"))
    rows = rows.select("*", F.explode(F.sequence(F.col("at") - F.col("before"), "at")).alias("paragraph"))
    rows = rows.select("*", F.explode(F.sequence("at", F.col("at") + F.col("after"))).alias("last"))
    rows = rows.withColumn("lines", F.col("last") - F.col("paragraph") + 1)
    inner = F.aggregate(near(F.col("paragraph") + 2, F.greatest(F.lit(0), F.col("lines") - 2)), F.lit(0), lambda a, b: a + b)
    # A run with several telling lines is taken once, from the first of them.
    earlier = F.exists(F.slice("telling", F.col("paragraph") + 1, F.col("at") - F.col("paragraph")), lambda x: x)
    rows = rows.where((inner <= longest) & ~earlier)
    return rows.select("id", "copy", "paragraph", "lines", F.array_join(F.slice("all", F.col("paragraph") + 1, F.col("lines")), "\n").alias("notice"))


def _without_overlaps(found: DataFrame) -> DataFrame:
    """The best paragraphs of each document that share no line: single lines first, then the most similar and shortest.

    Licences often open with a line that reserves all rights. It is no notice of its own if the grant follows
    within five lines.
    """
    order = F.struct((F.col("lines") > 1).alias("wrapped"), (-F.col("similarity")).alias("unlike"), "lines", "paragraph", "family", "probability", "similarity", "notice")
    ranked = found.groupBy("id", "copy").agg(F.sort_array(F.collect_list(order)).alias("ranked"))

    def add(kept: Column, x: Column) -> Column:
        meets = lambda y: (y["paragraph"] < x["paragraph"] + x["lines"]) & (x["paragraph"] < y["paragraph"] + y["lines"])
        return F.when(F.exists(kept, meets), kept).otherwise(F.concat(kept, F.array(x)))

    kept = F.aggregate("ranked", F.slice("ranked", 1, 0), add)
    grants = lambda x: lambda y: (y["family"] != "proprietary") & (y["paragraph"] - x["paragraph"]).between(0, 5)
    ranked = ranked.select("id", kept.alias("kept"))
    kept = F.filter("kept", lambda x: (x["family"] != "proprietary") | ~F.exists("kept", grants(x)))
    return ranked.select("id", F.explode(kept).alias("found")).select("id", *[f"found.{c}" for c in ("paragraph", "family", "probability", "similarity", "notice")])


def scan_licences(
    docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text", min_probability: float = 0.5, min_similarity: float = 0.6
) -> DataFrame:
    """One row per licence notice: (id, paragraph, family, probability, similarity, notice).

    paragraph is the number of the notice's first line, from 0; notice holds all its lines. A paragraph is of
    the unknown class unless its likeliest family is right with at least ``min_probability`` and one of that
    family's notices is found to ``min_similarity`` or more. Null and empty texts hold no notice. Repeated documents give repeated rows.
    Other columns are ignored.
    """
    workspace.checkpoint_root(docs.sparkSession)
    # Only paragraphs that can pass the comparison with the notices have to be classified.
    telling = f"(?<![a-z0-9])(?:{'|'.join(telling_words(min_similarity))})(?![a-z0-9])"
    paragraphs = _paragraphs(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), telling)
    classed = model.outputs(with_ngrams(paragraphs, "notice"))
    # The checkpoint keeps the classifier and the comparison from being evaluated again for each use of their results.
    classed = classed.where(F.array_max("outputs") >= model.least_output(min_probability)).checkpoint()
    place, probability = model.judge("outputs")
    classed = classed.select("*", place.alias("place"), probability.alias("probability"))
    families = F.array(*[F.lit(f) for f in (UNKNOWN, *sorted(NOTICES))])
    similarity = F.get(_similarity(F.col("ngrams")), F.col("place"))
    found = classed.select("id", "copy", "paragraph", "lines", F.get(families, "place").alias("family"), "probability", similarity.alias("similarity"), "notice")
    return _without_overlaps(found.where(F.col("similarity") >= min_similarity)).withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licences(docs, train(docs))
