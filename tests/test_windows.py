"""Tests for windowed drift metrics against a NumPy reference, including late data, failures and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tallywick.sources.versions import VersionedFolder
from tallywick.streaming.feeds import InputChangedError
from tallywick.streaming.jobs import stream_window_drift
from tests import brute_force as slow
from tests.tables import frame, write_rows

DRIFT_METRICS = ["clipped", "mean_z", "std_ratio", "shifted", "psi"]


def brute_force_drift_metrics(train: np.ndarray, production: np.ndarray) -> list[float]:
    q1, median, q3 = np.quantile(train, [0.25, 0.5, 0.75])
    train, production = (
        (values - median) / slow.divisor(q3 - q1) for values in (train, production)
    )
    train, unclipped = (
        (values - train.min()) / slow.divisor(np.ptp(train))
        for values in (train, production)
    )
    production, edges, train_std = (
        unclipped.clip(0, 1),
        np.quantile(train, np.arange(11) / 10),
        slow.divisor(train.std()),
    )
    for i in range(1, 11):
        edges[i] = edges[i] if edges[i] > edges[i - 1] else edges[i - 1] + 1e-12
    histograms = (np.histogram(values, edges)[0] for values in (production, train))
    p, q = (np.maximum(counts / max(counts.sum(), 1), 1e-6) for counts in histograms)
    mean_z = (production.mean() - train.mean()) / train_std
    return [
        (unclipped != production).sum(),
        mean_z,
        production.std() / train_std,
        abs(mean_z) >= 3,
        (p - q) @ np.log(p / q),
    ]


def assert_windows_correct(
    result: pd.DataFrame,
    input_dir,
    window_duration: timedelta,
    allowed_lateness: timedelta,
) -> None:
    rows, features = slow.feature_log(input_dir)
    train = features[rows.stage == "train"]
    is_production = (rows.stage == "prod").to_numpy()
    event_times, features = (
        rows.observed_at[is_production].reset_index(drop=True),
        features[is_production],
    )
    starts = event_times.dt.floor(window_duration)
    may_be_late = (
        event_times.cummax().shift() >= starts + window_duration + allowed_lateness
    )
    assert set(result.window_start) == set(
        starts[starts + window_duration + allowed_lateness <= event_times.max()]
    )
    for start, window in result.groupby("window_start"):
        (late_count,), row_indices = set(window.late_rows), np.flatnonzero(
            starts == start
        )
        on_time_indices = row_indices[: len(row_indices) - late_count]
        assert window.feature.tolist() == list(range(8)) and set(window.window_end) == {
            start + window_duration
        }
        assert (
            set(window.total_rows) == {len(row_indices)}
            and 0 <= late_count <= may_be_late[row_indices].sum()
        )
        expected = [
            brute_force_drift_metrics(a, b) if len(b) else [np.nan] * 5
            for a, b in zip(train.T, features[on_time_indices].T)
        ]
        assert_allclose(window[DRIFT_METRICS].to_numpy(float), expected, atol=1e-9)


def test_feature_log_window_drift_matches_reference(spark, data_dir):
    result = frame(stream_window_drift(spark, data_dir), "window_start", "feature")
    assert len(result) > 800
    assert_windows_correct(result, data_dir, timedelta(hours=6), timedelta(hours=24))


def test_late_rows_are_counted_and_closed_windows_are_written_exactly_once(
    spark, data_dir, tmp_path, monkeypatch
):
    # Synthetic log spanning a DST transition, stored in reverse. All hour 4 rows arrive after their window closes.
    rng = np.random.default_rng(2)
    midnight = datetime(2025, 3, 9)
    hours = [
        0,
        1.5,
        2,
        2.5,
        0.5,
        7,
        8,
        9,
        10,
        11,
        12,
        13,
        14,
        15,
        1,
        4,
        4.5,
        16,
        17,
        18,
        15.5,
        2,
        19,
        23,
    ]
    events = (
        [("train", -48)] * 11 + [("prod", hour) for hour in hours] + [("train", 500)]
    )
    rows = [
        (
            row_id,
            midnight + timedelta(hours=hour),
            stage,
            "web",
            rng.normal(size=8).tolist(),
            0.0,
            0,
            0,
            0.5,
        )
        for row_id, (stage, hour) in enumerate(events)
    ]
    rows[-1] = (-1, *rows[-1][1:])
    input_dir = write_rows(
        tmp_path / "in", "feature_log", [rows[-1], *rows[28::-1]], like=data_dir
    )
    original_publish = VersionedFolder.publish
    original_await = StreamingQuery.awaitTermination
    state_row_counts = []

    def publish_then_fail(self, writer, number=None, complete=None):
        target = original_publish(self, writer, number, complete)
        if number == 2:
            raise RuntimeError("stopped")
        return target

    def await_and_record_state_size(self):
        original_await(self)
        state_row_counts.append(self.lastProgress.stateOperators[0].numRowsTotal)

    def run_stream(**overrides):
        settings = {"window_hours": 2, "lateness_hours": 3, **overrides}
        return frame(
            stream_window_drift(spark, input_dir, tmp_path / "out", **settings),
            "window_start",
            "feature",
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedFolder, "publish", publish_then_fail)
        run_stream()
    write_rows(tmp_path / "in", "feature_log", rows[::-1], like=data_dir)
    with monkeypatch.context() as patch:
        patch.setattr(StreamingQuery, "awaitTermination", await_and_record_state_size)
        result = run_stream()
    assert_windows_correct(result, input_dir, timedelta(hours=2), timedelta(hours=3))
    first_feature = result[result.feature == 0]
    assert first_feature.late_rows.tolist()[:4] == [
        1,
        1,
        2,
        0,
    ] and first_feature.total_rows.tolist()[:4] == [4, 3, 2, 1]
    assert first_feature.window_end.max() == midnight + timedelta(hours=20)

    output_df = spark.read.parquet(
        *VersionedFolder(spark, f"{tmp_path}/out/windows").published()
    )
    assert (
        len(frame(output_df.where("kind = 'summary'"), "window_start", "feature"))
        == len(result) - 8
    )
    assert state_row_counts == [8] and run_stream().equals(result)
    with pytest.raises(InputChangedError):
        run_stream(window_hours=1)


def test_empty_log_produces_no_windows(spark, data_dir, tmp_path):
    assert (
        stream_window_drift(
            spark, write_rows(tmp_path, "feature_log", [], like=data_dir)
        ).collect()
        == []
    )
