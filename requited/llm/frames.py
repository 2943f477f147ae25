"""DataFrame patterns that the corpus operators share."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.llm.words import chunk_texts

# Under 100 MB as Spark's hash table.
MAX_BROADCAST_IDS = 1_000_000


def map_text_chunks(
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str = "text",
) -> Column:
    """A column computed from whole texts, a bounded chunk of them at a time."""

    def in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(chunk) for chunk in chunk_texts(texts)])

    in_chunks.__name__ = compute.__name__
    return F.arrow_udf(in_chunks, result_type)(text)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(
    rows: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named fields of a struct as columns, computing the struct once."""
    held = unique_column_name(rows, "fields")
    return (
        rows.withColumn(held, struct)
        .withColumns({name: F.col(held)[name] for name in names})
        .drop(held)
    )


def total_text_bytes(rows: DataFrame) -> int:
    """The size of all texts in UTF-8."""
    return rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def sum_vectors(
    rows: DataFrame,
    vectors_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """The sum of the vectors that all batches give. Each task sends one partial sum, of ``size`` entries at most."""

    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for vector in vectors_of(batch):
                total += vector
        entries = np.flatnonzero(total)
        yield pa.record_batch({"entry": entries, "value": total[entries]})

    sums = (
        rows.mapInArrow(partial_sum, "entry long, value double")
        .groupBy("entry")
        .sum("value")
        .toArrow()
    )
    result = np.zeros(size)
    result[sums[0].to_numpy()] = sums[1].to_numpy()
    return result


def filter_by_doc_ids(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is listed. The list is counted, and texts are shuffled only if it is long."""
    ids = listed.select("doc_id")
    return docs.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", "semi"
    )


def document_key() -> Column:
    """Tells documents apart even where ids are null or repeated. Only rows equal in id and text share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
