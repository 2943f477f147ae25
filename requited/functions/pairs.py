"""Column expressions for a swipe's user pair. Ids are opaque and compare by their UTF-8 bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIR_KEY_COLUMNS = ("user_lo", "user_hi")


def has_both_ids() -> Column:
    return F.col("user_id").isNotNull() & F.col("target_id").isNotNull()


def has_distinct_users() -> Column:
    """Return false for a self-swipe and null if an id is missing, so a filter drops both cases."""
    return F.col("user_id") != F.col("target_id")


def is_non_self_like() -> Column:
    return F.col("is_like") & has_distinct_users()


def unordered_pair(
    left_col: str = "user_id", right_col: str = "target_id"
) -> tuple[Column, Column]:
    """Return the symmetric pair key ``(user_lo, user_hi)``. Uses two columns because ids may contain any delimiter."""
    return F.least(left_col, right_col).alias("user_lo"), F.greatest(
        left_col, right_col
    ).alias("user_hi")


def pair_label() -> Column:
    """Format the pair as ``lo:hi`` for display. Different pairs can share a label, so never group by it."""
    return F.concat("user_lo", F.lit(":"), "user_hi")


def sender() -> Column:
    """Return the sender of a like stored by pair key."""
    return F.when(F.col("from_lo"), F.col("user_lo")).otherwise(F.col("user_hi"))


def recipient() -> Column:
    """Return the recipient of a like stored by pair key."""
    return F.when(F.col("from_lo"), F.col("user_hi")).otherwise(F.col("user_lo"))


def match_id(*like_id_cols: str) -> Column:
    """Hash the pair key and the columns identifying the match-completing like into an id that is stable on retry."""
    return F.sha2(
        F.concat_ws(":", F.length("user_lo"), *PAIR_KEY_COLUMNS, *like_id_cols), 256
    )
