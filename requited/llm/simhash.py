"""Detect near-duplicate documents by the Hamming distance between their 64-bit SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from requited.graph.components import component_labels
from requited.llm.frames import document_key, map_text_chunks, unique_column_name
from requited.llm.hamming_search import find_spanning_edges
from requited.sources.scratch import materialize

# Matches Spark's xxhash64 seed, so shingle hashes can be reproduced in SQL.
_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long, setting each bit that is set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words`` is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [_majority_bits(text.lower().split(), shingle_words) for text in encoded],
            pa.int64(),
        )

    return map_text_chunks(compute_fingerprints, "long", text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, so all texts with no words share
    a component. Rows with null ids are grouped normally; a component with only null ids has a null ``component_id``.
    """
    fingerprints, representatives = _find_groups(docs, shingle_words, max_distance)
    component_id = F.col("leader.doc_id").alias("component_id")
    return fingerprints.join(representatives, "fingerprint").select(
        "document.doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the smallest id in each of the :func:`near_duplicate_groups`, breaking ties by hash."""
    _, representatives = _find_groups(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "copy")
    window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.to_json(F.struct("*").dropFields("text")))
    )
    # The window and the join share one shuffle of the texts, as long as the join key needs no cast and the join
    # is not a semi join, which Spark would push below the window.
    ranked = docs.withColumn(key_col, document_key().cast("string")).withColumn(
        rank_col, F.row_number().over(window)
    )
    representative_keys = representatives.select(
        F.col("leader").cast("string").alias(key_col)
    ).distinct()
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(representative_keys, key_col)
        .drop(key_col, rank_col)
    )


def _find_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Map each ``document`` to its ``fingerprint``, and each fingerprint to its group's representative (``leader``).

    Fingerprints are deduplicated before the search. Both results are backed by materialized tables, so Spark can
    split skewed keys when joining them.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(document_key().alias("document"), fingerprint), "fingerprints"
    )
    sort_key = F.struct(F.isnull("document.doc_id"), "document")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct",
    )
    labels = component_labels(
        find_spanning_edges(distinct.select("fingerprint"), max_distance)
    )
    labelled = distinct.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(
        labelled.withColumn("label", F.coalesce("label", "fingerprint")), "members"
    )
    groups = materialize(
        members.groupBy("label").agg(F.min("first")["document"].alias("leader")),
        "groups",
    )
    return fingerprints, members.join(groups, "label").select("fingerprint", "leader")


def _majority_bits(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
