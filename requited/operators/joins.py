"""Join helpers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requited.sources.scratch import materialize


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions).drop(
        *key_aliases.values()
    )


def prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys in a micro-batch. Hash collisions may let a few extra rows through.

    The batch's key hashes are materialized first so that Spark knows their size. If small, they are broadcast and
    the table is filtered as it is scanned, whereas a plain join would shuffle the whole table for every batch.
    """
    key_hashes = materialize(
        batch.select(F.xxhash64(*keys).alias("_wanted")).distinct(), "batch-keys"
    )
    return table.join(key_hashes, F.xxhash64(*keys) == F.col("_wanted"), "semi")


def tiled_skew_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 1000
) -> DataFrame:
    """Run a salted many-to-many join that spreads each skewed key's output across many tasks.

    Adaptive query execution only sees a join's input, which can be small even when the output is large. A skewed
    key's left rows are salted into tiles of about ``tile_rows``, and its right rows are replicated to every tile.
    """
    tiles_per_key = F.ceil(F.count("*") / tile_rows).alias("_tiles")
    skewed_keys = materialize(
        left.groupBy(key).agg(tiles_per_key).filter("_tiles > 1"), "crowded-keys"
    )
    tile_count = F.coalesce("_tiles", F.lit(1))
    salted_left = left.join(skewed_keys, key, "left").withColumn(
        "_tiles", F.pmod(F.xxhash64(*left.columns), tile_count)
    )
    replicated_right = right.join(skewed_keys, key, "left").withColumn(
        "_tiles", F.explode(F.sequence(F.lit(0), tile_count - 1))
    )
    return salted_left.join(replicated_right, [key, "_tiles"]).drop("_tiles")
