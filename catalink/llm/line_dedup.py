"""Delete runs of lines that the corpus has already seen, by winnowing over line hashes.

Every three consecutive lines form a gram, and in each window of three grams the smallest hash is kept as a
fingerprint, so any repeated run of five lines shares one. A line with enough letters and digits is a fingerprint
by itself. The earliest place of each fingerprint (smallest document id, then position) stays. Every later
place is compared with it line by line in both directions, and the lines that agree are joined to runs. A run
goes if it holds enough letters and digits as a whole: a shared notice does, whether in one line or ten, while
a closing brace or ``return 0;`` that two programs have in common stays.

Beyond its outermost fingerprint a repeated run reaches at most two lines, so these neighbours travel
with the fingerprint and no document has to be looked up again. Everything runs on Spark's own
functions; only hashes are shuffled to find repeats, and a very common line is reduced to its earliest
place before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalink.sources.tables import read_table

GRAM = WINDOW = 3


def _near(hashes: Column, start: Column, step: int) -> Column:
    """The hashes of the next lines from ``start`` on, in the direction of ``step``; null beyond the text."""
    return F.array(*[F.get(hashes, start + step * k) for k in range(WINDOW - 1)])


def _fingerprint(hashes: Column, key: Column, pos: Column, lines: int) -> Column:
    """A fingerprint with its neighbours."""
    return F.struct(
        key.alias("key"),
        pos.alias("pos"),
        F.lit(lines).alias("lines"),
        _near(hashes, pos - 1, -1).alias("before"),
        _near(hashes, pos + lines, 1).alias("after"),
    )


def _holds_letters(text: Column, least: int) -> Column:
    """Whether a text has at least so many letters and digits; reads no further than needed."""
    return text.rlike(f"^(?:[^\\p{{L}}\\p{{N}}]*+[\\p{{L}}\\p{{N}}]){{{least}}}")


def _agreeing(a: Column, b: Column) -> Column:
    """How many leading hashes of two arrays are equal."""
    equal = [F.coalesce(a[k] == b[k], F.lit(False)) for k in range(WINDOW - 1)]
    count = F.lit(0)
    for k in reversed(range(WINDOW - 1)):
        count = F.when(equal[k], count + 1).otherwise(0)
    return count


def fingerprints(rows: DataFrame, least: int) -> DataFrame:
    """(doc, key, pos, lines, before, after) of every fingerprint of the texts in (doc, text)."""
    lines = F.split("text", "\n", -1)
    hashed = rows.select(
        "doc",
        F.transform(lines, lambda x: F.xxhash64(x)).alias("hashes"),
        F.transform(lines, lambda x: F.length(x)).alias("sizes"),
        F.transform(lines, lambda x: _holds_letters(x, least)).alias("telling"),
    )
    last = F.size("hashes") - GRAM
    gram = lambda i: F.struct(
        F.xxhash64(*[F.get("hashes", i + k) for k in range(GRAM)]).alias("key"),
        (-i).alias("pos"),
        sum((F.get("sizes", i + k) for k in range(GRAM)), F.lit(0)).alias("size"),
    )
    grams = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), gram)).otherwise(F.array().cast("array<struct<key:bigint,pos:int,size:int>>"))
    hashed = hashed.select("doc", "hashes", "telling", grams.alias("grams")).where(F.size("hashes") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("grams") - (WINDOW - 1)))
    minima = F.array_distinct(F.transform(starts, lambda j: F.array_min(F.slice("grams", j, WINDOW))))
    minima = F.filter(minima, lambda g: g["size"] > 0)  # null without grams, 0 for blank lines
    of_lines = F.filter(
        F.transform("hashes", lambda h, i: F.when(F.get("telling", i), _fingerprint(F.col("hashes"), h, i, 1))),
        lambda x: x.isNotNull(),
    )
    of_runs = F.transform(minima, lambda g: _fingerprint(F.col("hashes"), g["key"], -g["pos"], GRAM))
    return hashed.select("doc", F.explode(F.concat(of_lines, of_runs)).alias("found")).select("doc", "found.*")


def repeated_runs(rows: DataFrame, least: int) -> DataFrame:
    """(doc, runs): for each document that has any, the first and last positions of its repeated runs."""
    found = fingerprints(rows, least)
    place = F.struct("doc", "pos", "before", "after")
    first = found.groupBy("key", "lines").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    later = found.join(first.drop("times"), ["key", "lines"]).where("doc != first.doc or pos != first.pos")
    begin = F.col("pos") - _agreeing(F.col("before"), F.col("first.before"))
    end = F.col("pos") + F.col("lines") + _agreeing(F.col("after"), F.col("first.after"))
    # Ranges that overlap or touch form one run: a new one begins where all before it have ended.
    ranges = later.select("doc", begin.alias("begin"), end.alias("end")).groupBy("doc", "begin").agg(F.max("end").alias("end"))
    in_order = Window.partitionBy("doc").orderBy("begin")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("new", (F.col("begin") > F.coalesce(reached, F.lit(-1))).cast("int"))
    runs = starts.withColumn("run", F.sum("new").over(in_order)).groupBy("doc", "run")
    joined = runs.agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    return joined.groupBy("doc").agg(F.collect_list(F.struct("begin", "end")).alias("runs"))


def delete_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 25) -> DataFrame:
    """(row, kept_text, n_lines, n_removed): every document as a struct and what is left of its text.

    A run of lines goes if it occurs earlier, in a document with a smaller id or above in the same one, and has
    at least ``least`` letters and digits. Runs are found if they have five lines or a line that holds so many
    letters and digits itself. Null text stays null with no lines. Rows with a null id are kept whole. Exact
    copies of a row under the same id keep the same lines; other rows that share an id are ordered by
    a hash of their text.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"))).alias("doc"),
        F.col(text_col).alias("text"),
    )
    runs = repeated_runs(rows.where("doc is not null").select("doc", "text"), least)
    text_of = lambda run: F.array_join(F.slice("lines", run["begin"] + 1, run["end"] - run["begin"]), "\n")
    long_runs = F.filter("runs", lambda run: _holds_letters(text_of(run), least))
    gone = F.flatten(F.transform(long_runs, lambda run: F.sequence(run["begin"], run["end"] - 1)))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    return (
        rows.join(runs, "doc", "left")
        .select("row", "text", "runs", F.split("text", "\n", -1).alias("lines"))
        .select("row", "text", "lines", gone.alias("gone"))
        .select(
            "row",
            F.when(F.coalesce(F.size("gone"), F.lit(0)) <= 0, F.col("text"))
            .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
            .alias("kept_text"),
            F.greatest(F.size("lines"), F.lit(0)).alias("n_lines"),
            F.greatest(F.size("gone"), F.lit(0)).alias("n_removed"),
        )
    )


def drop_repeated_lines(docs: DataFrame, text_col: str = "text", own_share: float = 0.2, **options) -> DataFrame:
    """The documents with their repeated lines deleted, all other columns as they were.

    A document goes as a whole if less than ``own_share`` of its text is left: it is a copy of earlier
    ones, and its few edited lines make no text of their own. Texts without repeated lines stay.
    """
    kept = delete_repeated_lines(docs, text_col=text_col, **options)
    own = F.length(F.trim("kept_text")) >= F.lit(own_share) * F.length(F.col("row")[text_col])
    kept = kept.where((F.col("n_removed") == 0) | own & F.col("kept_text").rlike("\\S"))
    return kept.select(*[F.col("kept_text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document the corpus has already seen, and the text without them."""
    kept = delete_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_removed", "kept_text")
