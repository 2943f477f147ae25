"""Predefined corpus processing jobs.

Each job takes ``(spark, sf_dir)``, where ``sf_dir`` is a directory of Parquet tables, and returns a result for every
input row.
"""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requited.llm.decontamination import with_leaks
from requited.llm.frames import filter_by_doc_ids
from requited.llm.html_extraction import with_main_text
from requited.llm.mixing import Mixture, source_names
from requited.llm.quality_classifier import quality_scores
from requited.llm.quality_rules import with_quality_verdict
from requited.llm.simhash import near_duplicate_groups
from requited.llm.substring_dedup import remove_repeats
from requited.llm.token_counts import with_token_counts

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_CUTOFF = 0.3
NUM_FOLDS = 5


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def filter_labelled_good(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the documents labelled with quality 1."""
    return filter_by_doc_ids(docs_df, labels_df.filter(F.col("quality") == 1))


def standard_mixture(docs_df: DataFrame) -> Mixture:
    """Build a mixture of 1.5x the corpus size, capped at two epochs, with weights assigned round-robin in name order."""
    return Mixture(
        docs_df,
        dict(zip(source_names(docs_df), cycle(SOURCE_WEIGHTS))),
        scale=1.5,
        max_epochs=2,
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the item count, closest item and its word-level edit distance."""
    leaks_df = with_leaks(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    closest_match = F.get("leaks", 0)
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["distance"].alias("edit_distance"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return with_token_counts(
        read_table(spark, sf_dir, "documents"), TOKENIZER_FILE
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words :func:`standard_mixture` samples from each document, with its source's target."""
    return standard_mixture(read_table(spark, sf_dir, "documents")).usage()


REPEATED_SUBSTRINGS_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, count(*) OVER ahead = 13 AS is_whole, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (SELECT *, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents, and return word counts and a hash of the remaining text."""
    # Match only whitespace that is not already a single space.
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    deduplicated_df = remove_repeats(read_table(spark, sf_dir, "documents"), window=13)
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = with_main_text(read_table(spark, sf_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality statistics and verdict, using documents labelled good as the reference set."""
    docs_df = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_quality_verdict(
        docs_df, filter_labelled_good(docs_df, read_table(spark, sf_dir, "labels"))
    ).drop("text")


def quality_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the ``held_out`` fold (one of five)."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    ).eqNullSafe(0)
    training_labels_df = read_table(spark, sf_dir, "labels").filter(~is_held_out)
    scores_df = quality_scores(
        read_table(spark, sf_dir, "documents"), training_labels_df
    )
    predicted = (F.col("score") >= QUALITY_CUTOFF).cast("int")
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
