"""Event-time progress tracking that a single outlier record cannot advance.

Spark's watermark follows the maximum event time. One producer with clock skew would advance it permanently, and
every subsequent record would be dropped as late. These jobs use the median event time of each micro-batch instead,
and only for state eviction.
"""

# Stream clocks are epoch microseconds. These sentinels bound all real timestamps and leave headroom for arithmetic.
BEGINNING, END = -(2**62), 2**62

# A batch with fewer records than this cannot advance the clock past the previous batch's median.
MIN_CONFIRMING_RECORDS = 100


def confirmed_time(median_us: int, record_count: int, previous_median_us: int) -> int:
    """Return the confirmed stream time: the batch median, capped at the previous median for small batches."""
    return (
        median_us
        if record_count >= MIN_CONFIRMING_RECORDS
        else min(median_us, previous_median_us)
    )
