"""Binary search over a small, sorted list of constants."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark interprets lambdas row by row, so searches of up to this many boundaries are unrolled to allow codegen.
_SMALL_BOUNDARY_COUNT = 15


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string, avoiding the JVM call per element that ``lit`` makes."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def search_sorted(value: Column, boundaries: Sequence, element_type: str) -> Column:
    """Count the sorted ``boundaries`` that are at most ``value`` using binary search. Returns 0 for null."""
    boundary_array = array_literal(boundaries, element_type)

    def unroll_search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(
            boundary_array[mid] <= value, unroll_search(mid + 1, high)
        ).otherwise(unroll_search(low, mid))

    if 0 < len(boundaries) <= _SMALL_BOUNDARY_COUNT:
        return unroll_search(0, len(boundaries))
    strides = array_literal(
        [2**bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)
