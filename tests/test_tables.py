"""Tests for cleaning, profiling, joining and storing tables. All test data is synthetic."""

from __future__ import annotations

import math
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from tallywick.operators.bounded import TooManyRowsError, collect_bounded
from tallywick.operators.cleaning import (
    Fences,
    Imputer,
    count_row_occurrences,
    has_missing,
    summarise_quality,
    to_numeric,
)
from tallywick.operators.joins import lookup_join, salted_join
from tallywick.operators.merging import merge_sum, upsert
from tallywick.session import LOCAL_FOLDER_ENV_VAR, get_shared_folder
from tallywick.sources.catalog import CatalogTable
from tallywick.sources.csv import read_csv, write_csv
from tallywick.sources.scripts import run_script, split_statements
from tests.tables import frame, make_df_from_rows


def test_null_and_nan_are_equivalent_missing_values(spark):
    df = make_df_from_rows(
        spark,
        [("a", None), ("a", math.nan), ("", math.inf), (None, 1.0)],
        "`the name` string, `x.y` double",
    )
    assert summarise_quality(count_row_occurrences(df)) == {
        "rows": 4,
        "repeated_rows": 1,
        "missing": {"the name": 1, "x.y": 2},
    }
    assert df.where(~has_missing(df)).collect() == [("", math.inf)]


def test_imputes_with_mean_median_and_mode(spark):
    rows = [
        (1.0, 1, 9, "b", None),
        (2.0, 2, 3, "a", None),
        (math.inf, 10, None, None, None),
        (None, None, None, None, None),
    ]
    df = make_df_from_rows(spark, rows, "a double, b int, c int, d string, e double")
    imputer = Imputer.fit(
        df, {"a": "mean", "b": "median", "c": "mode", "d": "mode", "e": "median"}
    )
    assert imputer.transform(df).collect()[2:] == [
        (1.5, 10, 3, "a", None),
        (1.5, 2, 3, "a", None),
    ]
    with pytest.raises(ValueError, match="unknown strategy"):
        Imputer.fit(df, {"a": "guess"})


def test_to_numeric_casts_string_columns(spark):
    df = make_df_from_rows(
        spark, [("1", "1.5"), ("x", None)], "mixed string, clean string"
    )
    assert to_numeric(df, df.columns).collect() == [(1.0, 1.5), (None, None)]
    assert to_numeric(df, df.columns, "ignore").collect() == [("1", 1.5), ("x", None)]


def test_iqr_fences_cap_outlier_and_preserve_nulls(spark):
    df = make_df_from_rows(
        spark,
        [(x,) for x in (50_000, 9_999_999, 55_000, 60_000, 65_000, None)],
        "pay bigint",
    )
    fences = Fences.fit(df, ["pay"])
    assert (fences.lower[0], fences.upper[0]) == (40_000, 80_000)
    result = df.select(fences.capped("pay"), fences.is_outlier("pay")).collect()
    assert [result[i] for i in (0, 1, 5)] == [
        (50_000, False),
        (80_000, True),
        (None, False),
    ]


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(11), "rows", limit=10)


@pytest.mark.parametrize("null_safe", [False, True])
def test_hot_keys_bypass_shuffle_in_large_join(
    spark, nothing_fits_a_broadcast, null_safe
):
    facts_df = spark.range(0, 9_000, 1, 6).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.range(-1, 4_000).selectExpr(
        "nullif(id, -1) AS key", "id * 10 AS value"
    )
    result = frame(
        lookup_join(facts_df, lookup_df, ["key"], "left", null_safe).withColumn(
            "task", spark_partition_id()
        ),
        "id",
    )
    expected = (
        (result.key * 10)
        .where(result.key < 4_000)
        .mask(result.key.isna() & null_safe, -10)
    )
    assert len(result) == 9_000 and result.value.equals(expected)
    assert (
        result.task[result.key == 2].nunique()
        == result.task[result.key.isna()].nunique()
        == 6
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


def test_upsert_and_merge_sum_by_key(spark):
    target_df = make_df_from_rows(
        spark, [(1, "kept", 10), (2, "changed", 20)], "id int, name string, pay bigint"
    )
    updates_df = make_df_from_rows(spark, [(2, None), (3, 30)], "id int, pay bigint")
    assert sorted(upsert(target_df, updates_df, "id").collect()) == [
        (1, "kept", 10),
        (2, "changed", None),
        (3, None, 30),
    ]
    assert sorted(
        merge_sum(target_df.drop("name"), updates_df.fillna(5), ["id"]).collect()
    ) == [(1, 10), (2, 25), (3, 30)]


def test_catalog_table_lifecycle(spark, tmp_path):
    table = CatalogTable.create(
        spark,
        "pupils",
        StructType.fromDDL("id int, name string"),
        f"{tmp_path}/it's here",
        [(1, "a")],
    )
    table.insert(make_df_from_rows(spark, [(2, "b")], "x int, y string"))
    table.insert(
        make_df_from_rows(spark, [("ignored", 3)], "name string, id int"), ["id"]
    )
    table.add_column("score", "double")
    assert sorted(table.read().collect()) == [
        (1, "a", None),
        (2, "b", None),
        (3, None, None),
    ]
    table.update(
        make_df_from_rows(spark, [(1, 1.0), (2, 2.0)], "id int, score double"), "id"
    )
    table.update(
        make_df_from_rows(spark, [(2, 5.0), (9, 9.0)], "id int, score double"), "id"
    )
    assert sorted(table.read().collect()) == [
        (1, "a", None),
        (2, "b", 5.0),
        (3, None, None),
    ]


def test_create_replaces_only_catalog_tables_owned_by_this_library(spark, tmp_path):
    schema = StructType.fromDDL("id int")
    original_df = CatalogTable.create(
        spark, "again", schema, f"{tmp_path}/first", [(1,)]
    ).read()
    assert (
        CatalogTable.create(spark, "again", schema, f"{tmp_path}/second")
        .read()
        .isEmpty()
        and original_df.count() == 1
    )
    spark.range(1).write.saveAsTable("foreign_table")
    with pytest.raises(FileExistsError):
        CatalogTable.create(spark, "foreign_table", schema, f"{tmp_path}/third")


def test_salted_join_distributes_skewed_key(spark):
    facts_df = spark.range(0, 9_000, 1, 12).selectExpr("if(id % 3 = 0, -1L, id) AS key")
    joined_df = salted_join(
        facts_df,
        spark.range(-1, 4_500).toDF("key").withColumn("found", lit(1)),
        ["key"],
        "left",
    )
    assert joined_df.selectExpr("count(*)", "count(found)").first() == (9_000, 6_000)
    assert (
        "SPARK_PARTITION_ID"
        in joined_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        r"SELECT 'a;\';', r'\'",
        ' SELECT "b;" AS `c;` -- it\'s; here\n',
        " /* a /* b; */ c's; */ SELECT 2",
    ]
    assert split_statements(";".join(statements) + ";; -- the end;") == statements


def test_run_script_returns_results_in_order_and_cleans_up_catalog(spark):
    script = """
        CREATE TABLE kept (id BIGINT) USING parquet; CREATE TEMP VIEW sized AS SELECT count(*), ';' FROM kept;
        SELECT * FROM sized; INSERT INTO kept SELECT * FROM given; -- and again;
        SELECT * FROM sized
    """
    databases = spark.catalog.listDatabases()
    for _ in range(2):
        results = run_script(spark, script, {"given": spark.range(3)})
        assert [df.collect() for df in results] == [[(0, ";")], [(3, ";")]]
    assert (
        spark.catalog.listDatabases() == databases
        and spark.catalog.currentDatabase() == "default"
    )
    assert not any(map(spark.catalog.tableExists, ("kept", "sized", "given")))


def test_run_script_preserves_row_order_and_existing_temp_views(spark):
    spark.range(1).createOrReplaceTempView("numbers")
    query = "WITH odd AS (SELECT * FROM numbers WHERE id % 2 = 1) SELECT id, '{x};' FROM odd ORDER BY id DESC;"
    assert run_script(spark, query, {"numbers": spark.range(5)})[0].collect() == [
        (3, "{x};"),
        (1, "{x};"),
    ]
    assert spark.table("numbers").count() == 1


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    texts = [
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        " pad ",
        "\n",
        "\r",
        "a\r\nb",
        "#note",
        "\tx",
        "null",
        "\U0001f600",
        "x" * 70_000,
    ]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf, -math.inf]
    rows = [(text, i, numbers[i % len(numbers)]) for i, text in enumerate(texts)]
    schema = "text string, id int, x double"
    write_csv(
        make_df_from_rows(spark, [*rows, ("", 99, math.nan)], schema), str(tmp_path)
    )
    assert read_csv(spark, str(tmp_path), schema).orderBy("id").collect() == [
        *rows,
        (None, 99, None),
    ]


def test_read_csv_drops_unnamed_index_from_external_file(spark, tmp_path):
    (tmp_path / "sheet.csv").write_bytes(
        b',Unit Price,note\r\n0,1.5,"two\nlines"\r\n1,,plain\r\n'
    )
    df = read_csv(spark, str(tmp_path / "sheet.csv"), drop_index=True)
    assert df.dtypes == [("Unit Price", "double"), ("note", "string")]
    assert df.collect() == [(1.5, "two\nlines"), (None, "plain")]


def test_shared_folder_is_never_local_on_a_cluster(spark, monkeypatch):
    monkeypatch.setenv(LOCAL_FOLDER_ENV_VAR, "/local")
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    for master, expected in (
        ("yarn", "hdfs:/warehouse/tallywick-shared"),
        ("local[2]", "/local"),
    ):
        stub_context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        stub_session = SimpleNamespace(
            conf={"spark.sql.warehouse.dir": "hdfs:/warehouse"},
            sparkContext=stub_context,
        )
        assert get_shared_folder(stub_session) == expected
    stub_session.conf["spark.sql.warehouse.dir"], stub_context.master = (
        "file:/home/spark-warehouse",
        "yarn",
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(stub_session)


def test_run_script_last_only_does_not_evaluate_earlier_queries(spark):
    script = "SELECT raise_error('unwanted'); WITH a AS (SELECT 1) SELECT * FROM a; CREATE TEMP VIEW b AS SELECT 2"
    assert [df.collect() for df in run_script(spark, script, {}, last_only=True)] == [
        [(1,)]
    ]
