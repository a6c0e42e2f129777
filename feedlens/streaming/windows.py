"""Time window aggregation for streaming and batch DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedlens.functions.times import HALF_HOUR, format_interval


@dataclass(frozen=True)
class TimeWindows:
    """Epoch-aligned, half-open [start, end) windows over the event-time column `time`.

    Windows are tumbling by default, or sliding if `slide` is set. `lateness` is the watermark
    delay: once event time is that far past a window's end, a stream evicts the window's state and
    drops late rows for it. Without it, no row is ever dropped and every window stays open.
    """

    time: str
    size: timedelta = HALF_HOUR
    slide: timedelta | None = None
    lateness: timedelta | None = None

    def aggregate(
        self, df: DataFrame, aggregates: Sequence[Column], keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per window and key: `window_start`, `window_end`, keys and aggregates."""
        if self.lateness is not None:
            df = df.withWatermark(self.time, format_interval(self.lateness))
        window = F.window(
            self.time,
            format_interval(self.size),
            format_interval(self.slide or self.size),
        )
        aggregated_df = df.groupBy(window, *keys).agg(*aggregates)
        return aggregated_df.select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            *aggregated_df.columns[1:],
        )
