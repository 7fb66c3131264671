"""Read tables as file streams and run streaming queries over all available data."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallywick.session import session_settings
from tallywick.sources.files import (
    get_file_status,
    glob_paths,
    read_json,
    set_increasing_mtimes,
    write_json,
)
from tallywick.sources.outputs import JobOutput
from tallywick.sources.tables import (
    SCHEMAS,
    read_table,
    get_table_size_bytes,
    resolve_table_path,
    build_table_path,
)
from tallywick.sources.versions import VersionedFolder

BATCH_BYTES = 1 << 30
_MIN_LANDING_FILES = 3
_MIN_REPLAY_FILES = 6
_SOURCE_STATE_FILE = "_source.json"

# Each shuffle partition has a state store that adds overhead to every micro-batch, so use few for small state.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "2"}


class InputChangedError(ValueError):
    """Raised when a stream's previously ingested input or its ingestion settings have changed."""


def read_table_stream(
    output: JobOutput, data_dir: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the table as a stream with its declared schema, in micro-batches of up to roughly ``batch_bytes``.

    A directory is streamed in place, so files added later are picked up by the next run. A single file is split
    once into landing files in the output directory, one per micro-batch. New rows in a single file cannot be
    identified, so later runs raise ``InputChangedError`` if the file has changed.
    """
    spark = output.spark
    table_path = build_table_path(data_dir, table)
    reader = spark.readStream.schema(SCHEMAS[table])
    landing_path = output.versions("landing").latest()
    if not landing_path and glob_paths(spark, f"{table_path}/[^_.]*"):
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(table_path)
    file_status = get_file_status(spark, resolve_table_path(spark, data_dir, table))
    if not landing_path:
        df = read_table(spark, data_dir, table)
        num_files = max(_MIN_LANDING_FILES, file_status["bytes"] / batch_bytes)
        writer = df.write.format("parquet").option(
            "maxRecordsPerFile", math.ceil(df.count() / num_files)
        )
        landing_path = output.versions("landing").publish(
            writer,
            complete=lambda path: write_json(
                spark, f"{path}/{_SOURCE_STATE_FILE}", file_status
            ),
        )
    if read_json(spark, f"{landing_path}/{_SOURCE_STATE_FILE}") != file_status:
        raise InputChangedError(
            f"{table} has changed; deliver it as a folder of files, or start in a new output folder"
        )
    return reader.option("maxFilesPerTrigger", 1).parquet(landing_path)


def replay_in_order(
    output: JobOutput,
    data_dir: str,
    table: str,
    order_by: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the table in micro-batches of consecutive ``order_by`` ranges, regardless of its file layout.

    ``order_by`` must increase as rows are added. Each run writes the rows above the previous high-water mark to
    landing files in the output directory, so appended rows are processed incrementally.
    """
    spark = output.spark
    landing = output.versions("landing")
    source_df = new_df = read_table(spark, data_dir, table)
    high_water_mark = (
        landing.read(source_df.schema).agg(F.max(order_by)).first()[0]
        if landing.latest()
        else None
    )
    if high_water_mark is not None:
        new_df = source_df.where(col(order_by) > high_water_mark)
    if (new_row_count := new_df.count()) or not landing.latest():
        new_bytes = (
            get_table_size_bytes(spark, data_dir, table)
            * new_row_count
            / max(source_df.count(), 1)
        )
        partitioned_df = new_df.repartitionByRange(
            max(_MIN_REPLAY_FILES, math.ceil(new_bytes / batch_bytes)), order_by
        )
        landing.publish(
            partitioned_df.write.format("parquet"),
            complete=lambda target: set_increasing_mtimes(
                spark, _sort_by_part_number(glob_paths(spark, f"{target}/part-*"))
            ),
        )
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1)
    version_dirs = ",".join(path.rpartition("/")[2] for path in landing.published())
    return reader.parquet(f"{landing.path}/{{{version_dirs}}}")


def _sort_by_part_number(paths: list[str]) -> list[str]:
    return sorted(paths, key=lambda path: int(path.rpartition("/")[2].split("-")[1]))


def run_batches(
    output: JobOutput,
    stream_df: DataFrame,
    folder: VersionedFolder,
    publish_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Process all available data in ``stream_df``, publishing each micro-batch exactly once.

    ``publish_batch(batch_df, batch_id)`` must publish version ``batch_id`` of ``folder``. A batch that Spark replays
    after a restart is not written again if its version is already published.
    """
    next_version = folder.next_number()

    def publish_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < next_version:
            # A replayed batch must still be fully evaluated so that its state store updates are committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            publish_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(publish_once)
        .trigger(availableNow=True)
    )
    # A streaming query copies the session config at startup, so the overrides are only needed during start().
    with session_settings(output.spark, settings or {}):
        query = writer.option("checkpointLocation", output.path("checkpoint")).start()
    query.awaitTermination()
