"""Build a training mixture from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage and ``sf_dir``
contains the ``labels`` and ``benchmark`` tables. Every stage except the last preserves the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requited.llm.decontamination import decontaminate
from requited.llm.jobs import filter_labelled_good, read_table, standard_mixture
from requited.llm.quality_rules import filter_by_quality
from requited.llm.simhash import drop_near_duplicates
from requited.llm.substring_dedup import drop_repeats
from requited.sources.scratch import WorkingTable, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too dissimilar to those labelled good."""
    return filter_by_quality(
        docs, filter_labelled_good(docs, read_table(spark, sf_dir, "labels"))
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of 13 or more words that occur in an earlier document, and drop documents left empty."""
    deduped_df = drop_repeats(docs, window=13)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack words into blocks and sample the weighted mixture, returning one row per shard and slot."""
    return standard_mixture(docs).blocks()


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Between stages the corpus is materialized as Parquet on shared storage, replacing the stage's input and
    intermediate tables.
    """
    docs = read_table(spark, sf_dir, "documents")
    corpus = WorkingTable(docs.limit(0), "corpus")
    *cleaning_stages, (_, mixing_stage) = STAGES
    for _, stage in cleaning_stages:
        with scratch_scope():
            corpus.update(stage(spark, docs, sf_dir))
        docs = corpus.rows
    return mixing_stage(spark, docs, sf_dir)
