"""Streaming jobs for request scoring, customer totals and drift monitoring.

Late rows are always processed, except in ``stream_window_drift``, which closes windows with a watermark. Restarts
do not change the results. To resume a job, run it again with the same ``output_dir``.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, isnotnull, lit

from tallywick.functions.numeric import CENTS_TYPE, all_finite, cents, sigmoid
from tallywick.models.artifacts import InvalidArtifact, ServedModel, ThresholdPolicy
from tallywick.models.serving import apply_threshold_policies, score_requests
from tallywick.operators.drift import (
    DriftBaseline,
    detect_mean_shift,
    count_range_violations,
)
from tallywick.operators.merging import merge_sum
from tallywick.operators.scaling import (
    MinMaxScaler,
    StandardScaler,
    TransformStep,
    TransformChain,
)
from tallywick.plans.feature_log import (
    FEATURES,
    PROD,
    TRAIN,
    NUM_FEATURES,
    filter_by_stage,
    read_valid_rows,
    with_features,
)
from tallywick.plans.monitoring import INNER_DECILES, fit_robust_minmax_chain
from tallywick.plans.serving import (
    LOGISTIC_MODEL_FILE,
    POLICY_FILES,
    read_serving_artifact,
)
from tallywick.session import checkpoint
from tallywick.sources.catalog import PartitionedCatalogTable, table_name
from tallywick.sources.files import exists, glob_paths, read_json, write_json
from tallywick.sources.outputs import JobOutput
from tallywick.streaming.feeds import (
    BATCH_BYTES,
    SMALL_STATE_CONF,
    read_table_stream,
    replay_in_order,
    run_batches,
)
from tallywick.streaming.windows import TumblingWindows

__all__ = [
    "stream_clip_counter",
    "stream_customer_totals",
    "stream_daily_drift",
    "stream_request_scoring",
    "stream_window_drift",
]

# Consecutive IDs share a bucket, since customers who signed up at the same time tend to be active at the same time.
_CUSTOMER_BUCKET_EXPR = "pmod(customer_id DIV 4096, 1024) AS bucket"
_TOTALS_SCHEMA = f"customer_id bigint, lines bigint, cents {CENTS_TYPE}, bucket bigint"
_RESPONSES_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, accepted boolean, probability double, label int, "
    "threshold_version string, day int, batch bigint"
)


def _load_or_fit_baseline(
    output: JobOutput, data_dir: str, step: TransformStep
) -> TransformStep:
    """Fit ``step`` on the training stage and save it on the first run. Later runs load it, so it stays fixed."""
    path = output.path("baseline.json")
    if not exists(output.spark, path):
        TransformChain(FEATURES, [step]).fit(
            filter_by_stage(read_valid_rows(output.spark, data_dir), TRAIN)
        ).save(output.spark, path)
    return TransformChain.load(output.spark, path, FEATURES).steps[0]


def _read_production_stream(
    output: JobOutput, data_dir: str, batch_bytes: int
) -> DataFrame:
    return filter_by_stage(
        with_features(read_table_stream(output, data_dir, "feature_log", batch_bytes)),
        PROD,
    )


def _publish_streaming_aggregate(
    output: JobOutput, name: str, aggregate_df: DataFrame
) -> DataFrame:
    """Publish a small streaming aggregate in complete mode after each micro-batch and return the latest snapshot."""
    folder = output.versions(name)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        folder.publish(batch_df.write.format("parquet"), batch_id)

    run_batches(
        output, aggregate_df, folder, publish_batch, "complete", SMALL_STATE_CONF
    )
    return folder.read(aggregate_df.schema)


def stream_clip_counter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain running counts of each feature's production values below and above its training range."""
    output = JobOutput(spark, "stream_clip_counter", output_dir)
    scaler = _load_or_fit_baseline(output, data_dir, MinMaxScaler())
    counts_df = count_range_violations(
        _read_production_stream(output, data_dir, batch_bytes),
        FEATURES,
        scaler.min,
        scaler.max,
    )
    return _publish_streaming_aggregate(output, "counts", counts_df)


def stream_daily_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain a daily report of each production feature's drift from its training mean and standard deviation."""
    output = JobOutput(spark, "stream_daily_drift", output_dir)
    baseline = _load_or_fit_baseline(output, data_dir, StandardScaler())
    production_df = _read_production_stream(output, data_dir, batch_bytes).withColumn(
        "day", col("observed_at").cast("date")
    )
    return _publish_streaming_aggregate(
        output,
        "daily_drift",
        detect_mean_shift(production_df, FEATURES, baseline, by=["day"]),
    )


def _load_or_fit_scaled_baseline(
    output: JobOutput, data_dir: str
) -> tuple[TransformChain, DriftBaseline]:
    """Return the scaling chain and scaled training distribution, fitted on the first run and loaded on later runs."""
    path = output.path("baseline.json")
    if not exists(output.spark, path):
        train_df = filter_by_stage(read_valid_rows(output.spark, data_dir), TRAIN)
        chain, bin_edges = fit_robust_minmax_chain(train_df, INNER_DECILES)
        baseline = DriftBaseline.fit(chain.transform(train_df), FEATURES, bin_edges)
        write_json(
            output.spark,
            path,
            {"chain": chain.to_dict(), "distribution": asdict(baseline)},
        )
    artifact = read_json(output.spark, path)
    return TransformChain.from_dict(artifact["chain"], FEATURES), DriftBaseline(
        **artifact["distribution"]
    )


def stream_window_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_hours: float = 6,
    lateness_hours: float = 24,
    batch_bytes: int = BATCH_BYTES,
    follow_files: bool = False,
) -> DataFrame:
    """Scale the production stream and publish each window's drift and clipping metrics once, when it closes.

    A window closes when a row arrives with an event time at least ``lateness_hours`` past its end. ``late_rows``
    counts how many of its ``total_rows`` arrived too late to be included in the metrics, which are null if every row
    was late. Open windows are omitted. Rows are replayed in ``row_id`` order. If the log is a directory whose files
    already arrive in that order, set ``follow_files`` to read it in place.
    """
    output = JobOutput(spark, "stream_window_drift", output_dir)
    windows = TumblingWindows(
        "observed_at", timedelta(hours=window_hours), timedelta(hours=lateness_hours)
    )
    chain, baseline = _load_or_fit_scaled_baseline(output, data_dir)
    robust_scaler, minmax_scaler = chain.steps

    def compute_drift_metrics(df: DataFrame) -> DataFrame:
        robust_scaled_df = robust_scaler.transform(df, FEATURES).withColumn(
            "outside", array(minmax_scaler.outside(FEATURES))
        )
        clipped_flags = [col("outside")[i] == 1 for i in range(NUM_FEATURES)]
        return baseline.compare(
            minmax_scaler.transform(robust_scaled_df, FEATURES),
            FEATURES,
            "window",
            clipped=clipped_flags,
        )

    if follow_files:
        log_df = read_table_stream(output, data_dir, "feature_log", batch_bytes)
    else:
        log_df = replay_in_order(output, data_dir, "feature_log", "row_id", batch_bytes)
    closed_windows = windows.run(
        output, filter_by_stage(with_features(log_df), PROD), compute_drift_metrics
    )
    join_keys = ["window_start", "window_end", "feature"]
    metric_cols = ["clipped", "mean_z", "std_ratio", "shifted", "psi"]
    window_features_df = closed_windows.arrivals.withColumn(
        "feature", explode(lit(list(range(NUM_FEATURES))))
    )
    report_df = window_features_df.join(closed_windows.summaries, join_keys, "left")
    return report_df.selectExpr(
        *join_keys,
        "total_rows",
        "total_rows - coalesce(n, 0) AS late_rows",
        *metric_cols,
    )


def _get_partitioned_table(
    output: JobOutput, name: str, schema: str, *partition_by: str
) -> PartitionedCatalogTable:
    """Open the job's table in the ``name`` directory and report its catalog name."""
    catalog_table_name = table_name(output.spark, name, output.path(name))
    output.report(table=catalog_table_name)
    return PartitionedCatalogTable.open(
        catalog_table_name, output.versions(name), schema, partition_by
    )


def stream_customer_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain a table of line counts and sales per customer by merging in the totals of each micro-batch.

    The catalog table is partitioned by customer bucket. A batch reads and rewrites only the partitions it affects.
    """
    output = JobOutput(spark, "stream_customer_totals", output_dir)
    totals_table = _get_partitioned_table(output, "totals", _TOTALS_SCHEMA, "bucket")
    merge_keys = ["customer_id", "bucket"]
    lines_df = read_table_stream(output, data_dir, "retail_lines", batch_bytes)
    valid_df = lines_df.where(isnotnull("customer_id") & all_finite(["unit_price"]))
    amounts_df = valid_df.select(
        "customer_id", expr(_CUSTOMER_BUCKET_EXPR), cents("unit_price").alias("cents")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = checkpoint(
            batch_df.groupBy(merge_keys).agg(
                count("*").alias("lines"), F.sum("cents").alias("cents")
            )
        )
        totals_table.replace_partitions(
            merge_sum(
                batch_totals_df, totals_table.read(like=batch_totals_df), merge_keys
            ),
            batch_id,
        )

    run_batches(output, amounts_df, totals_table.folder, merge_batch)
    return totals_table.read().selectExpr(
        "customer_id", "lines", "double(cents) / 100 AS total_sales"
    )


def _load_policies(
    spark: SparkSession, policy_dir: str | None
) -> list[ThresholdPolicy]:
    if policy_dir is None:
        return [
            ThresholdPolicy.parse(read_serving_artifact(spark, None, name))
            for name in POLICY_FILES
        ]
    paths = glob_paths(spark, f"{policy_dir}/*.json")
    if not paths:
        raise InvalidArtifact(f"{policy_dir} holds no policy")
    return [ThresholdPolicy.load(spark, path) for path in paths]


def _get_unprocessed_requests(
    batch_df: DataFrame, responses_table: PartitionedCatalogTable
) -> DataFrame:
    """Return the batch's distinct requests that have no response yet. Assumes duplicates share a received date."""
    requests_df = checkpoint(
        batch_df.distinct().withColumn("day", expr("unix_date(date(received_at))"))
    )
    # Within the batch's day partitions, filtering on its ID range lets the scan skip most files by their statistics.
    min_id, max_id = requests_df.agg(F.min("request_id"), F.max("request_id")).first()
    processed_df = responses_table.read(like=requests_df).where(
        col("request_id").between(min_id, max_id)
    )
    return requests_df.join(processed_df, "request_id", "left_anti")


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    policy_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Score each logistic service request once, using the threshold policy in effect when it was received.

    Policy files are reloaded and validated for every micro-batch, so a new policy takes effect without a restart.
    Responses are written to a catalog table partitioned by received date and batch. Each batch is deduplicated
    against only the matching day partitions, so the stream itself is stateless.
    """
    output = JobOutput(spark, "stream_request_scoring", output_dir)
    model = ServedModel.parse(
        read_serving_artifact(spark, model_path, LOGISTIC_MODEL_FILE)
    )
    requests_df = read_table_stream(
        output, data_dir, "score_requests", batch_bytes
    ).where("service = 'logistic'")
    responses_table = _get_partitioned_table(
        output, "answers", _RESPONSES_SCHEMA, "day", "batch"
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_requests(
            _get_unprocessed_requests(batch_df, responses_table), "body", model
        )
        scored_df = scored_df.select(
            "request_id",
            "received_at",
            "day",
            "accepted",
            sigmoid("margin").alias("probability"),
        )
        labelled_df = apply_threshold_policies(
            scored_df, _load_policies(spark, policy_dir)
        )
        responses_table.replace_partitions(
            labelled_df.withColumn("batch", lit(batch_id)), batch_id
        )

    run_batches(output, requests_df, responses_table.folder, score_batch)
    return responses_table.read().drop("day", "batch")
