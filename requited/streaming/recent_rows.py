"""Streaming state that holds a window of recent rows, for jobs that join each micro-batch with recent history."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from requited.sources.tables import Batch, IncrementalTable
from requited.streaming.clock import BEGINNING


def max_timestamp_us(df: DataFrame, time: str, previous_max_us: int = BEGINNING) -> int:
    """Return the maximum of the ``time`` column and ``previous_max_us``, in microseconds since the Unix epoch."""
    return df.agg(
        F.greatest(F.max(F.unix_micros(time)), F.lit(previous_max_us))
    ).first()[0]


class RecentRows(IncrementalTable):
    """State table of rows at or after a moving ``horizon``. Batches write only new rows, and scans skip expired files.

    Every batch scans this state, so it suits batch intervals of a minute or more. Advance it after the batch's outputs
    are written, so that a retried batch either reads the same state or is recognized as already committed.
    """

    IS_PRIVATE = True

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, time: str
    ):
        super().__init__(spark, location, schema)
        self._time = time

    @property
    def horizon(self) -> int:
        return self.progress().get("horizon", BEGINNING)

    def read(self) -> DataFrame:
        return self._from(super().read(), self.horizon)

    def advance(
        self, new_df: DataFrame, horizon: int, batch: Batch, **progress: Any
    ) -> None:
        """Append new rows and expire all rows older than ``horizon``, which never decreases."""
        horizon = max(horizon, self.horizon)
        self.add(
            new_df,
            lambda df: self._from(df, horizon),
            batch,
            {**progress, "horizon": horizon},
        )

    def _from(self, df: DataFrame, horizon: int) -> DataFrame:
        return df.filter(F.col(self._time) >= F.timestamp_micros(F.lit(horizon)))
