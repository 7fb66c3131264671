"""Spark session utilities and the shared directory for checkpoints and side outputs."""

from __future__ import annotations

import io
import os
import sys
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallywick.sources.files import qualify_path, write_bytes

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column operation costs more than planning a wide query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile larger methods, so wide projections run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

LOCAL_FOLDER_ENV_VAR = "TALLYWICK_LOCAL_FOLDER"

_MAX_CONCURRENT_ACTIONS = 5
_THREAD_SWITCH_SECONDS = 1e-4
_SAVED_ATTR = "_tallywick_saved"
_PACKAGE_SHIPPED_ATTR = "_tallywick_shipped"
_ship_package_lock = threading.Lock()


def build_session(
    app_name: str = "tallywick",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's default config. Results do not depend on these defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config within a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor must be able to reach.

    Without the setting it is a folder in the warehouse, unless the session is local and the caller names another
    in the environment variable ``TALLYWICK_LOCAL_FOLDER``. A cluster whose warehouse is on a local disk is refused.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        shared_dir = (
            f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tallywick-shared"
        )
        if sc.master.partition("[")[0] == "local":
            shared_dir = os.environ.get(LOCAL_FOLDER_ENV_VAR) or shared_dir
        elif shared_dir.startswith("file:"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it survives executor loss. No-op if already materialized."""
    if _SAVED_ATTR in vars(df):
        return df
    get_shared_folder(df.sparkSession)
    return _mark_as_saved(df.checkpoint())


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but as Parquet to enable size estimates and column pruning."""
    path = make_unique_path(df.sparkSession, label)
    df.write.parquet(path)
    return _mark_as_saved(df.sparkSession.read.schema(df.schema).parquet(path))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    # An action makes many short JVM calls and must reacquire the GIL after each, so lower the switch interval.
    original_interval = sys.getswitchinterval()
    sys.setswitchinterval(_THREAD_SWITCH_SECONDS)
    try:
        with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(action))
                for action in actions
            ]
            return [future.result() for future in futures]
    finally:
        sys.setswitchinterval(original_interval)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions for this session."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        int(configured)
        if configured.isdigit()
        else spark.sparkContext.defaultParallelism
    )


def ship_package() -> None:
    """Distribute this package to the executors once per SparkContext, so they do not need it installed."""
    sc = SparkContext.getOrCreate()
    package_dir = Path(__file__).parent
    with _ship_package_lock:
        # If the package is not a directory, it was loaded from an archive already submitted with the job.
        if _PACKAGE_SHIPPED_ATTR in vars(sc) or not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        spark = SparkSession.active()
        path = qualify_path(spark, f"{make_unique_path(spark, 'code')}.zip")
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        setattr(sc, _PACKAGE_SHIPPED_ATTR, True)


def _mark_as_saved(df: DataFrame) -> DataFrame:
    setattr(df, _SAVED_ATTR, True)
    return df
