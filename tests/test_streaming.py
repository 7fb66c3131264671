"""Tests for streaming jobs with new input, failures and restarts."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallywick.jobs import equivalent_sql
from tallywick.sources.versions import VersionedFolder
from tallywick.streaming import jobs
from tallywick.streaming.feeds import InputChangedError
from tests.tables import assert_same_rows, frame, report, write_rows


def write_part_file(folder: Path, table_name: str, table, part_name: str) -> None:
    (folder / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"{table_name}.parquet" / f"{part_name}.parquet")


def test_running_stream_loads_new_policy(spark, data_dir, tmp_path, monkeypatch):
    # Synthetic requests with a predicted probability of about 0.4.
    body = json.dumps({"schema_version": "logreg_v1", "features": [10, 5, 0, 100]})
    rows = [(i, datetime(2025, 3, 20), "logistic", body) for i in range(30)]
    input_dir = write_rows(tmp_path / "in", "score_requests", rows, like=data_dir)
    (tmp_path / "old.json").write_text(
        json.dumps({"policy_version": "old", "threshold": 0.1})
    )
    original_publish = VersionedFolder.publish

    def publish_and_change_policy(self, writer, number=None, complete=None):
        if number == 0:
            new_policy = {
                "policy_version": "new",
                "threshold": 0.9,
                "effective_from": "2025-03-19",
            }
            (tmp_path / "new.json").write_text(json.dumps(new_policy))
        return original_publish(self, writer, number, complete)

    monkeypatch.setattr(VersionedFolder, "publish", publish_and_change_policy)
    responses = frame(
        jobs.stream_request_scoring(
            spark, input_dir, tmp_path / "out", policy_dir=str(tmp_path)
        ),
        "request_id",
    )
    assert responses.groupby(["threshold_version", "label"]).size().to_dict() == {
        ("old", 1): 10,
        ("new", 0): 20,
    }


def test_restart_rejects_single_file_input_with_appended_rows(
    spark, data_dir, tmp_path
):
    retail_lines = pq.read_table(f"{data_dir}/retail_lines.parquet")
    pq.write_table(retail_lines.slice(0, 9), tmp_path / "retail_lines.parquet")
    first_result, rerun_result = (
        jobs.stream_customer_totals(spark, tmp_path, tmp_path / "out").toArrow()
        for _ in range(2)
    )
    assert_same_rows(rerun_result, first_result)
    pq.write_table(retail_lines.slice(0, 20), tmp_path / "retail_lines.parquet")
    with pytest.raises(InputChangedError):
        jobs.stream_customer_totals(spark, tmp_path, tmp_path / "out")
