"""Tests for bucketed and partitioned catalog tables, and for metrics observed during writes."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallywick.operators.scaling import ClipCounter, MinMaxScaler, TransformChain
from tallywick.plans import monitoring, staff
from tallywick.sources.catalog import BucketSpec, CatalogTable, PartitionedCatalogTable
from tallywick.sources.outputs import RESULT, JobOutput
from tallywick.sources.versions import VersionedFolder
from tests.tables import assert_same_rows, frame, load, report, make_df_from_rows


def test_upsert_and_update_on_bucket_key_shuffle_only_updates(
    spark, tmp_path, monkeypatch, capsys
):
    plans, original_write = [], CatalogTable._write

    def capture_plan_and_write(self, df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_write(self, df)

    base_df = spark.range(0, 1_000, 1, 5).selectExpr(
        "id", "string(id) AS name", "1.0D AS pay"
    )
    table = CatalogTable.create(
        spark,
        "bucketed_pay",
        base_df.schema,
        f"{tmp_path}/it's here",
        base_df,
        BucketSpec("id", 3),
    )
    updates_df = (
        spark.range(990, 1_010)
        .selectExpr("int(id) AS id")
        .groupBy("id")
        .count()
        .selectExpr("id", "2.0D AS pay")
    )
    monkeypatch.setattr(CatalogTable, "_write", capture_plan_and_write)
    table.upsert(updates_df, "id")
    assert table.read().selectExpr("count(*)", "count(name)", "sum(pay)").first() == (
        1_010,
        1_000,
        1_030,
    )
    table.update(updates_df, "id")
    assert table.read().selectExpr("count(*)", "count(pay)").first() == (1_010, 20)

    for plan in plans:
        target_plan = plan[: plan.index("FileScan")]
        assert (
            "SortMergeJoin" in target_plan
            and "Exchange" not in target_plan
            and "Bucketed: true" in plan
        )
    files = list(Path(table.folder.latest().removeprefix("file:")).glob("part-*"))
    keys_per_bucket = [pq.read_table(path)["id"].to_pylist() for path in files]
    assert len(files) == 3 and all(keys == sorted(keys) for keys in keys_per_bucket)


def test_bucketed_table_is_recovered_after_catalog_entry_is_dropped(
    spark, data_dir, tmp_path
):
    first_result = staff.salary_upsert(spark, data_dir, tmp_path).toArrow()
    table_name = report(tmp_path)["table"]
    spark.sql(f"DROP TABLE {table_name}")
    assert_same_rows(
        staff.salary_upsert(spark, data_dir, tmp_path).toArrow(), first_result
    )
    (ddl,) = spark.sql(f"SHOW CREATE TABLE {table_name}").first()
    assert re.search(r"CLUSTERED BY \(emp_id\)\s+SORTED BY \(emp_id\)", ddl)
    assert not [
        table
        for table in spark.sql("SHOW TABLES").collect()
        if table.tableName.startswith("writing")
    ]


def test_partitions_are_replaced_individually_and_recovery_skips_uncommitted_writes(
    spark, tmp_path
):
    folder = VersionedFolder(spark, f"{tmp_path}/a table")
    schema = "value string, part int"
    table = PartitionedCatalogTable.open("parted", folder, schema, ["part"])
    assert table.read().collect() == []
    table.replace_partitions(
        make_df_from_rows(spark, [("old", 1), ("kept", -2)], schema), 0
    )
    table.replace_partitions(
        make_df_from_rows(spark, [("new", 1), ("added", 3)], schema), 1
    )
    make_df_from_rows(spark, [("unfinished", 1)], schema).write.partitionBy(
        "part"
    ).parquet(f"{folder.path}/v00000002-0")
    expected = [("added", 3), ("kept", -2), ("new", 1)]
    assert sorted(table.read().collect()) == expected
    assert (
        sorted(
            PartitionedCatalogTable.open("parted", folder, schema, ["part"])
            .read()
            .collect()
        )
        == expected
    )
    assert len(spark.sql("SELECT * FROM parted WHERE part = 3").inputFiles()) == 1
    assert len(list(tmp_path.glob("*/v00000000-*/part=1/*.parquet"))) == 1


def test_clip_counter_accumulates_across_calls_without_extra_spark_jobs(spark):
    train_df = make_df_from_rows(spark, [(0, 5), (10, 6)], "a int, b int")
    chain = TransformChain(["a", "b"], [MinMaxScaler(clip=True)]).fit(train_df)
    clip_counter = ClipCounter()
    sc = spark.sparkContext
    sc.setJobGroup("clipping", "")
    for rows in ([(-1, 5), (10, 6), (11, 7)], [], [(99, 5)]):
        chain.transform(
            make_df_from_rows(spark, rows, "a int, b int"), clip_counter
        ).write.format("noop").mode("append").save()
    assert (clip_counter.by_column, clip_counter.total) == ({"a": 3, "b": 1}, 4)
    assert len(sc.statusTracker().getJobIdsForGroup("clipping")) <= 3
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize(
    "job", [monitoring.robust_minmax_features, monitoring.log_standardize_features]
)
def test_reported_counts_are_observed_in_a_single_write(spark, data_dir, tmp_path, job):
    result = frame(
        JobOutput(spark, "caller", tmp_path).table(
            RESULT, job(spark, data_dir, tmp_path)
        )
    )
    if "clipped_cells" in result:
        assert report(tmp_path)["clipped_total"] == result.clipped_cells.sum() > 0
    else:
        assert (
            report(tmp_path)["rejected_rows"]
            == len(load(data_dir, "feature_log")) - len(result)
            > 0
        )
    assert len(VersionedFolder(spark, f"{tmp_path}/{RESULT}").published()) == 1
