"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywick.sources.csv import read_csv
from tallywick.sources.files import exists, get_file_status

SCHEMAS = {
    "ads": "ad_id bigint, campaign string, clicks bigint, impressions bigint, cost bigint",
    "ad_visits": (
        "row_no bigint, daily_time_on_site double, age bigint, area_income double, daily_internet_usage double, "
        "ad_topic_line string, city string, male int, country string, visit_time string, clicked_on_ad int"
    ),
    "census": (
        "row_no bigint, age bigint, workclass string, fnlwgt bigint, education string, marital_status string, "
        "occupation string, relationship string, race string, sex string, capital_gain bigint, "
        "capital_loss bigint, hours_per_week bigint, native_country string, income string"
    ),
    "claimants": "casenum bigint, attorney int, clmsex int, clminsur int, seatbelt int, clmage double, loss double",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "drivers": "driver_id bigint, mean_dist_day double, mean_over_speed_perc double, flagged int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "employees": (
        "emp_id bigint, emp_name string, age bigint, gender string, doj date, dept string, city string, "
        "salary double"
    ),
    "feature_log": (
        "row_id bigint, observed_at timestamp_ntz, stage string, feed string, features array<double>, "
        "target double, y_true int, y_class int, y_score double"
    ),
    "homes": (
        "row_no bigint, price bigint, living_area bigint, bathrooms double, bedrooms bigint, lot_size double, "
        "age bigint, fireplace bigint"
    ),
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "retail_lines": (
        "invoice_no bigint, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz, "
        "unit_price double, customer_id bigint, country string"
    ),
    "salary_records": (
        "serial_no bigint, emp_id bigint, recorded_at timestamp_ntz, age string, gender string, "
        "education_level string, job_title string, years_experience double, salary double"
    ),
    "score_requests": "request_id bigint, received_at timestamp_ntz, service string, body string",
    "stores": (
        "store_no bigint, comp_price bigint, income bigint, advertising bigint, population bigint, price bigint, "
        "shelve_loc string, age bigint, education bigint, urban string, us string, high string"
    ),
}


def build_table_path(data_dir: str, name: str, extension: str = "parquet") -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.{extension}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (file or directory) with its schema, falling back to ``<name>.csv``."""
    path = resolve_table_path(spark, data_dir, name)
    if path.endswith(".csv"):
        return read_csv(spark, path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def get_table_size_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    return get_file_status(spark, resolve_table_path(spark, data_dir, name))["bytes"]


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's Parquet path, or its CSV path if only the CSV exists."""
    parquet_path = build_table_path(data_dir, name)
    csv_path = build_table_path(data_dir, name, "csv")
    return (
        csv_path
        if exists(spark, csv_path) and not exists(spark, parquet_path)
        else parquet_path
    )
