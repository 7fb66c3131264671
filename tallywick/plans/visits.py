"""Profiling, reporting and CSV round-trip jobs for the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallywick.functions.numeric import clamped_mean
from tallywick.functions.recode import map_values
from tallywick.functions.text import hour_of_day
from tallywick.operators.cleaning import (
    Fences,
    count_row_occurrences,
    finite_or_null,
    summarise_quality,
)
from tallywick.operators.joins import global_aggregate
from tallywick.operators.profiling import head_and_tail, profile
from tallywick.operators.ranking import is_first
from tallywick.operators.reshaping import stack_variants
from tallywick.session import checkpoint
from tallywick.sources.csv import read_csv
from tallywick.sources.outputs import JobOutput
from tallywick.sources.tables import SCHEMAS, read_table

__all__ = ["click_log_report", "table_profile", "visit_csv_round_trip"]

BEHAVIOUR_FEATURES = [
    "daily_time_on_site",
    "age",
    "area_income",
    "daily_internet_usage",
]

# CSV header for the click log. The first column is an unnamed index.
CSV_HEADER = [
    "",
    "Daily Time Spent on Site",
    "Age",
    "Area Income",
    "Daily Internet Usage",
    "Ad Topic Line",
    "City",
    "Male",
    "Country",
    "Timestamp",
    "Clicked on Ad",
]


def table_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "ad_visits",
) -> DataFrame:
    """Profile each column's type, missing count, distinct count and mode, and report the first and last five rows."""
    df = read_table(spark, data_dir, table)
    head, tail = head_and_tail(df, df.columns[0])
    JobOutput(spark, "table_profile", output_dir).report(
        first_rows=head, last_rows=tail
    )
    return profile(read_table(spark, data_dir, table))


def click_log_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate visits and clicks by hour, gender, country and click outcome, after capping outliers.

    Flags the hour with the most clicks and the country with the highest mean time on site. Exports the capped log.
    """
    output = JobOutput(spark, "click_log_report", output_dir)
    visits = finite_or_null(read_table(spark, data_dir, "ad_visits"))
    capped = Fences.fit(visits, BEHAVIOUR_FEATURES).cap(visits)
    capped = capped.withColumns(
        {
            "hour": hour_of_day("visit_time"),
            "gender": map_values("male", {1: "male", 0: "female"}),
        }
    )
    clicks_above_mean_age = capped.where(
        (col("clicked_on_ad") == 1)
        & (col("age") > global_aggregate(capped, clamped_mean("age")))
    )
    output.report(
        quality=lambda: summarise_quality(count_row_occurrences(visits.drop("row_no"))),
        clickers_above_mean_age=clicks_above_mean_age.count,
        export=lambda: output.csv("capped_log", capped),
    )

    dimensions = {
        "hour": col("hour").cast("string"),
        "gender": col("gender"),
        "country": col("country"),
        "clicked": map_values("clicked_on_ad", {0: "0", 1: "1"}),
    }
    dimension_stats = checkpoint(
        stack_variants(capped, dimensions, "dimension", "level")
        .where("level IS NOT NULL")
        .groupBy("dimension", "level")
        .agg(
            expr("count(*) AS visits"),
            expr("count_if(clicked_on_ad = 1) AS clicks"),
            clamped_mean("daily_time_on_site").alias("mean_time"),
            expr("avg(age) AS mean_age"),
            expr("avg(area_income) AS mean_income"),
        )
    )
    hour_filter = expr("dimension = 'hour'")
    country_filter = expr("dimension = 'country' AND mean_time IS NOT NULL")
    is_peak_hour = is_first(
        dimension_stats,
        [-col("clicks"), col("level").try_cast("int")],
        among=hour_filter,
    )
    is_top_country = is_first(
        dimension_stats, [-col("mean_time"), "level"], among=country_filter
    )
    return dimension_stats.withColumn("is_top", is_peak_hour | is_top_country)


def visit_csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    infer_types: bool = False,
    drop_index: bool = False,
) -> DataFrame:
    """Export the click log as CSV, then read it back and return the result.

    A previous export is superseded, not deleted. The report's ``export`` is the directory with the current files.
    """
    output = JobOutput(spark, "visit_csv_round_trip", output_dir)
    visits = read_table(spark, data_dir, "ad_visits")
    output.report(export=output.csv("click_log", visits.toDF(*CSV_HEADER)))
    reloaded = read_csv(
        spark,
        output.path("click_log"),
        None if infer_types else SCHEMAS["ad_visits"],
        drop_index,
    )
    return reloaded.toDF(*visits.columns[drop_index:])
