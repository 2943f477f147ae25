"""Extract the main text of web pages using a wrapper (page template) inferred from all pages of the same host."""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from requited.llm.articles import extract_main_text
from requited.llm.frames import unique_column_name
from requited.llm.urls import extract_host
from requited.llm.wrappers import (
    Item,
    from_json,
    deserialize_chunks,
    generalise,
    page_expression,
    to_json,
    serialize_chunks,
)
from requited.sources.scratch import materialize

# Salts per host (the "lane" column). Page shapes are aligned in parallel per salt, then merged per host.
_NUM_SALTS = 64
_MAX_BUFFERED_SHAPE_CHARS = 1 << 20
# Wrappers with up to this many items merge shapes one at a time. Larger ones wait for a wrapper of similar size.
_MAX_INLINE_WRAPPER_SIZE = 2000
_WRAPPER_SCHEMA = pa.schema(
    dict(
        host=pa.string(),
        lane=pa.int32(),
        piece=pa.int32(),
        wrapper=pa.string(),
        child_counts=pa.list_(pa.int32()),
    )
)


def infer_wrappers(pages_df: DataFrame, max_items: int = 2000) -> DataFrame:
    """Infer a ``wrapper`` (JSON) for each ``host`` by aligning all of its pages.

    No HTML is shuffled: each task pre-aggregates its pages by shape and emits one small expression per shape. Shapes
    are aligned in sorted order, so the result does not depend on partitioning. ``max_items`` limits the size of a row,
    not of a wrapper: larger wrappers are chunked into rows that are numbered by ``piece`` and have ``child_counts``.
    """

    def align_salted_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            {"host": host, "lane": salt, "wrapper": to_json(wrapper)}
            for host, salt, wrapper in _align_sorted_groups(batches)
        )

    def align_hosts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            {
                "host": host,
                "piece": chunk_index,
                "wrapper": chunk_json,
                "child_counts": child_counts,
            }
            for host, _, wrapper in _align_sorted_groups(batches)
            for chunk_index, (chunk_json, child_counts) in enumerate(
                serialize_chunks(wrapper, max_items)
            )
        )

    host_pages_df = pages_df.select(extract_host("url").alias("host"), "html").dropna()
    shapes_df = host_pages_df.mapInArrow(
        _aggregate_by_shape, "host string, shape string, wrapper string"
    )
    salted_df = shapes_df.withColumns(
        {"lane": F.pmod(F.hash("shape"), _NUM_SALTS), "shape": F.xxhash64("shape")}
    )
    partials_df = _repartition_by_salted_host(salted_df, "shape").mapInArrow(
        align_salted_groups, from_arrow_schema(_WRAPPER_SCHEMA)
    )
    unsalted_df = partials_df.select(
        "host", "wrapper", F.col("lane").alias("shape"), F.lit(0).alias("lane")
    )
    wrappers_df = _repartition_by_salted_host(unsalted_df, "shape").mapInArrow(
        align_hosts, from_arrow_schema(_WRAPPER_SCHEMA)
    )
    return materialize(wrappers_df.drop("lane").hint("rebalance"), "wrappers")


def with_main_text(
    pages_df: DataFrame, wrappers_df: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column with the article's text blocks in document order, one per line.

    ``pages_df`` must have ``url`` and ``html`` columns. ``wrappers_df`` is inferred from the pages by default. A page
    with no host or no matching wrapper is used as its own wrapper. Null, empty and navigation-only pages produce an
    empty string. Unbalanced or truncated markup is tolerated.
    """
    host_wrappers_df = infer_wrappers(pages_df) if wrappers_df is None else wrappers_df
    is_chunk = (
        F.col("child_counts").isNotNull()
        if "child_counts" in host_wrappers_df.columns
        else F.lit(False)
    )
    host_col = unique_column_name(pages_df, "host")
    host_pages_df = pages_df.withColumn(host_col, extract_host("url"))
    chunks_df = host_wrappers_df.where(is_chunk)
    if chunks_df.isEmpty():
        return _extract_with_inline_wrappers(
            host_pages_df, host_col, host_wrappers_df
        ).drop(host_col)
    chunked_hosts_df = chunks_df.where(F.col("piece") == 0).select(
        F.col("host").alias(host_col)
    )
    inline_df = _extract_with_inline_wrappers(
        host_pages_df.join(chunked_hosts_df, host_col, "anti"),
        host_col,
        host_wrappers_df.where(~is_chunk),
    )
    return inline_df.unionByName(
        _extract_with_chunked_wrappers(
            host_pages_df.join(chunked_hosts_df, host_col, "semi"), host_col, chunks_df
        )
    ).drop(host_col)


def _extract_with_inline_wrappers(
    pages_df: DataFrame, host_col: str, wrappers_df: DataFrame
) -> DataFrame:
    """Extract the main text by joining each page to its host's single-row wrapper."""

    def extract(htmls: pa.Array, host_wrappers: pa.Array) -> pa.Array:
        parse_wrapper = lru_cache(256)(
            lambda wrapper_json: wrapper_json and from_json(wrapper_json)
        )
        texts = (
            extract_main_text(html.as_py() or "", parse_wrapper(wrapper_json.as_py()))
            for html, wrapper_json in zip(htmls, host_wrappers)
        )
        return pa.array(texts, pa.string(), size=len(htmls))

    wrapper_col = unique_column_name(pages_df, "wrapper")
    joined_df = pages_df.join(
        wrappers_df.select("host", "wrapper").toDF(host_col, wrapper_col),
        host_col,
        "left",
    )
    return joined_df.withColumn(
        "text", F.arrow_udf(extract, "string")("html", wrapper_col)
    ).drop(wrapper_col)


def _extract_with_chunked_wrappers(
    pages_df: DataFrame, host_col: str, chunks_df: DataFrame
) -> DataFrame:
    """Extract the main text using wrapper chunks, replicated once per (host, salt) and sorted before the pages."""
    salt = F.pmod(F.hash("url", "html"), _NUM_SALTS)
    salted_df = pages_df.select(
        F.col(host_col).alias("host"), salt.alias("lane"), F.struct("*").alias("page")
    )
    replicated_df = chunks_df.join(salted_df.select("host", "lane").distinct(), "host")
    sorted_df = _repartition_by_salted_host(
        salted_df.unionByName(replicated_df, allowMissingColumns=True),
        F.asc_nulls_last("piece"),
    )
    extracted_df = sorted_df.mapInArrow(
        _extract_salted_groups,
        StructType([sorted_df.schema["page"]]).add("text", "string"),
    )
    return extracted_df.select(
        F.col("page").withField("text", F.col("text")).alias("page")
    ).select("page.*")


def _extract_salted_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks, wrapper = [], None
    for batch in batches:
        texts = []
        for chunk_json, child_counts, html in zip(
            batch["wrapper"], batch["child_counts"], batch["page"].field("html")
        ):
            if chunk_json.is_valid:
                chunks.append((chunk_json.as_py(), child_counts.as_py()))
                continue
            if chunks:
                chunks, wrapper = [], deserialize_chunks(chunks)
            texts.append(extract_main_text(html.as_py() or "", wrapper))
        yield pa.record_batch(
            {"page": batch["page"].drop_null(), "text": pa.array(texts, pa.string())}
        )


def _repartition_by_salted_host(df: DataFrame, sort_col: Column | str) -> DataFrame:
    return df.repartition("host", "lane").sortWithinPartitions("host", "lane", sort_col)


def _aggregate_by_shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    aggregates: dict[tuple[str, str], Item] = {}

    def flush() -> pa.RecordBatch:
        rows = [
            {"host": host, "shape": shape, "wrapper": to_json(wrapper)}
            for (host, shape), wrapper in aggregates.items()
        ]
        aggregates.clear()
        return pa.RecordBatch.from_pylist(rows)

    buffered_chars = 0
    for host, html in (row for batch in batches for row in zip(*batch.columns)):
        page = page_expression(html.as_py())
        for item in page.walk():
            item.blocks.clear()
        key = (host.as_py(), str(page))
        if aggregates.setdefault(key, page) is not page:
            generalise(aggregates[key], page)
        elif (
            buffered_chars := buffered_chars + len(key[1])
        ) > _MAX_BUFFERED_SHAPE_CHARS:
            yield flush()
            buffered_chars = 0
    if aggregates:
        yield flush()


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for row in rows:
        buffer.append(row)
        if (
            buffered_chars := buffered_chars + len(row["wrapper"])
        ) > _MAX_BUFFERED_SHAPE_CHARS:
            yield pa.RecordBatch.from_pylist(buffer, _WRAPPER_SCHEMA)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _WRAPPER_SCHEMA)


def _align_sorted_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, Item]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return (
        (host, salt, _align_all(group))
        for (host, salt), group in groupby(rows, itemgetter("host", "lane"))
    )


def _align_all(rows: Iterable[dict]) -> Item:
    """Merge rows sorted by shape into a single wrapper.

    Expressions with the same shape are merged first, so the result does not depend on how many tasks emitted them.
    """
    merge_stack: list[tuple[int, Item]] = []
    for _, shape_rows in groupby(rows, itemgetter("shape")):
        wrapper = reduce(generalise, (from_json(row["wrapper"]) for row in shape_rows))
        size = len(wrapper.walk())
        while merge_stack and merge_stack[-1][0] <= max(
            _MAX_INLINE_WRAPPER_SIZE, 2 * size
        ):
            wrapper = generalise(merge_stack.pop()[1], wrapper)
            size = len(wrapper.walk())
        merge_stack.append((size, wrapper))
    return reduce(generalise, (wrapper for _, wrapper in merge_stack))
