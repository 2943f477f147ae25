"""A Z-order curve over two string columns.

Ids often share a prefix, so interleaving their bytes clusters poorly. Each id is first mapped to one of 1,024
quantile ranks with roughly equal row counts, and the bits of the two ranks are interleaved.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.functions.search import array_literal, search_sorted

RANK_BITS = 10
NUM_RANKS = 2**RANK_BITS
_SAMPLE_SIZE = 16 * NUM_RANKS


@dataclass(frozen=True)
class RankScale:
    """Sorted quantile boundaries that map a column's values to ranks."""

    boundaries: Sequence[str]

    def rank(self, value: Column) -> Column:
        return search_sorted(value, self.boundaries, "string")


def compute_rank_scales(
    df: DataFrame, columns: Sequence[str], row_count: int
) -> list[RankScale]:
    """Compute a rank scale per column from the quantiles of a random sample with a fixed target size."""
    sample = (
        df.select(*columns)
        .sample(min(1.0, _SAMPLE_SIZE / max(row_count, 1)), seed=0)
        .toArrow()
    )
    scales = []
    for column in columns:
        values = sample[column].drop_null().sort().to_pylist() or [""]
        scales.append(
            RankScale(
                [
                    values[rank * len(values) // NUM_RANKS]
                    for rank in range(1, NUM_RANKS)
                ]
            )
        )
    return scales


def interleave_bits(high: Column, low: Column) -> Column:
    """Interleave the bits of two ranks. Parsing a rank's binary digits in base 4 inserts a zero between its bits."""
    spread_lookup = array_literal(
        [int(f"{rank:b}", 4) for rank in range(NUM_RANKS)], "int"
    )
    return F.get(spread_lookup, high) * 2 + F.get(spread_lookup, low)
