"""Small synthetic corpora for tests."""

import os
import random
import re
from collections import Counter

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "block bucket copy count cut document fields fingerprint host label leaks offset order parsed pieces shard size "
    "spans wrapper"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two words",
    "nul\0byte and\u00a0no-break\u2003spaces \x1c\x85 stay inside words",
    "ÀÉÎ İstanbul ΣΊΣΥΦΟΣ straße e\u0301 \u0301 😀😀 漢字かな",
    "x" * 70_000,
    "  leading and trailing  \n",
    "echo " * 300,
]


def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words):
    """Generate deterministic sentences from random syllables."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na re si to vu wen ry é".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    ]
    for position in range(0, num_words, 9):
        words[position] = words[position].capitalize()
        words[position - 1] += "."
    return " ".join(words)


def table(spark, schema, rows, partitions=3):
    """Create a DataFrame from tuples. Omitted trailing columns become nulls."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).coalesce(partitions)


def make_documents(spark, rows, partitions=3):
    return table(spark, DOCUMENT_SCHEMA, rows, partitions)


def with_edge_case_rows(rows):
    """Return the rows plus edge-case texts, a duplicate of the first row, a duplicate ID, and two null-ID rows."""
    edge_cases = [(9000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *edge_cases,
        rows[0],
        (rows[0][0], generate_text("same id", 40)),
        (None, rows[1][1]),
        (None, generate_text("no id", 40)),
    ]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "dotted.name"]]
    )


def assert_conflicting_columns_preserved(df, *overwritten):
    columns = [
        f"`{name}`"
        for name in [*CONFLICTING_COLUMNS, "dotted.name"]
        if name not in overwritten
    ]
    assert {value for row in df.select(*columns).collect() for value in row} == {"mine"}


def collect_multiset(df, *columns):
    return Counter(tuple(row) for row in df.select(*columns).collect())
