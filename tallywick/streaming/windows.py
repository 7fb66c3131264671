"""Tumbling window aggregates that are published once, when a window closes, and never updated."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, window

from tallywick.functions.columns import quoted
from tallywick.operators.joins import global_aggregate
from tallywick.sources.files import exists, read_json, write_json
from tallywick.sources.outputs import JobOutput
from tallywick.streaming.feeds import SMALL_STATE_CONF, InputChangedError, run_batches

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = timedelta(microseconds=1)


class ClosedWindows(NamedTuple):
    """Results for closed windows. Both DataFrames have ``window_start`` and ``window_end`` columns.

    ``summaries`` aggregates the on-time rows. ``arrivals`` lists every closed window with its ``total_rows``,
    including late rows, so it also covers windows in which every row was late.
    """

    summaries: DataFrame
    arrivals: DataFrame


@dataclass(frozen=True)
class TumblingWindows:
    """Tumbling windows over a TIMESTAMP_NTZ column, aligned to 1970-01-01 00:00 regardless of session time zone.

    Windows are half-open: [start, end). A window closes, and its state is evicted, when a row arrives with an event
    time at least ``lateness`` past its end. Rows that arrive before then are always aggregated, and rows that
    arrive two batches later never are.
    """

    time_column: str
    length: timedelta = timedelta(hours=6)
    lateness: timedelta = timedelta(hours=24)

    def __post_init__(self) -> None:
        millisecond = timedelta(milliseconds=1)
        if self.length <= timedelta(0) or self.lateness < timedelta(0):
            raise ValueError(
                "the length must be positive and the lateness must not be negative"
            )
        if self.length % millisecond or self.lateness % millisecond:
            raise ValueError("a watermark counts in whole milliseconds")

    def run(
        self,
        output: JobOutput,
        stream_df: DataFrame,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> ClosedWindows:
        """Process the data available in ``stream_df``. ``aggregate_fn`` must be one aggregation grouped by ``window``.

        Each micro-batch publishes one version in the ``windows`` directory. Rows with ``kind`` 'summary' hold the
        aggregates of the windows it closed, and 'arrivals' rows hold its input row count per window. These counts
        are stateless, so late rows are still counted after their window's state is evicted.
        """
        self._refuse_other_settings(output)
        event_time = expr(
            f"timestamp_micros(timestampdiff(MICROSECOND, {_EPOCH}, {quoted(self.time_column)}))"
        )
        watermarked_df = stream_df.withColumn("_instant", event_time).withWatermark(
            "_instant", _format_interval(self.lateness)
        )
        windowed_df = watermarked_df.select(
            "*", window("_instant", _format_interval(self.length))
        )
        summaries_df = aggregate_fn(windowed_df)
        combined_df = summaries_df.withColumn("kind", lit("summary")).unionByName(
            windowed_df.selectExpr("window", "'arrivals' AS kind", "_instant"),
            allowMissingColumns=True,
        )
        folder = output.versions("windows")
        metric_cols = summaries_df.drop("window").columns

        def count_arrivals(batch_df: DataFrame) -> DataFrame:
            bounds = [
                _to_timestamp_ntz(f"window.{bound}").alias(f"window_{bound}")
                for bound in ("start", "end")
            ]
            max_event_time = _to_timestamp_ntz("max(_instant)").alias("latest")
            return batch_df.groupBy("kind", *bounds, *metric_cols).agg(
                count("_instant").alias("arrived"), max_event_time
            )

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            folder.publish(count_arrivals(batch_df).write.format("parquet"), batch_id)

        run_batches(
            output, combined_df, folder, publish_batch, "append", SMALL_STATE_CONF
        )
        published_df = output.spark.read.schema(
            count_arrivals(combined_df).schema
        ).parquet(*folder.published())
        arrivals_df = published_df.where("kind = 'arrivals'")
        totals_df = arrivals_df.groupBy("window_start", "window_end").agg(
            F.sum("arrived").alias("total_rows")
        )
        return ClosedWindows(
            published_df.where("kind = 'summary'").select(
                "window_start", "window_end", *metric_cols
            ),
            totals_df.where(
                col("window_end") + lit(self.lateness)
                <= global_aggregate(arrivals_df, F.max("latest"))
            ),
        )

    def _refuse_other_settings(self, output: JobOutput) -> None:
        path = output.path("windows.json")
        settings = {
            "length": _format_interval(self.length),
            "lateness": _format_interval(self.lateness),
        }
        if not exists(output.spark, path):
            write_json(output.spark, path, settings)
        if read_json(output.spark, path) != settings:
            raise InputChangedError(
                "this stream was started with other windows; start in a new output folder"
            )


def _format_interval(duration: timedelta) -> str:
    return f"{duration // _MICROSECOND} microseconds"


def _to_timestamp_ntz(timestamp_expr: str) -> Column:
    return expr(
        f"{_EPOCH} + unix_micros({timestamp_expr}) * INTERVAL '0.000001' SECOND"
    )
