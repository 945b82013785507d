"""Clean and mix a corpus of documents, stage by stage.

Each stage takes the documents that the one before it kept, as Parquet, and returns those it keeps with
their columns; the last returns the mixed corpus. A stage that fails can be run again on its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalink import workspace
from catalink.llm.decontamination import remove_contaminated
from catalink.llm.languages import keep_recognised, learn_languages
from catalink.llm.line_dedup import drop_repeated_lines
from catalink.llm.mixing import mix_documents
from catalink.llm.near_duplicates import keep_one_of_each_group
from catalink.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages of the corpus."""
    return keep_recognised(docs, learn_languages(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete lines that an earlier document already holds."""
    return drop_repeated_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote benchmark items."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source has its share of the words."""
    return mix_documents(docs)


STAGES = [
    ("language", identify_language),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written under the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = workspace.new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
