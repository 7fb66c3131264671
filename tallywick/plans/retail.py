"""Customer, country and data quality reports on an online retailer's invoice lines.

Sales are aggregated exactly in cents by summing the SQL expression ``amount``. It defaults to the unit price and
ignores the quantity. Pass ``quantity * unit_price`` for revenue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    isnotnull,
    lit,
    map_from_entries,
    map_keys,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallywick.functions.columns import double_sql, sort_key
from tallywick.functions.containers import filter_entries_above, top_entries
from tallywick.functions.numeric import all_finite, cents, finite
from tallywick.models.effects import fit_effects
from tallywick.operators.cleaning import (
    Fences,
    count_row_occurrences,
    finite_or_null,
    has_missing,
    missing_columns,
)
from tallywick.operators.merging import get_latest_by_key
from tallywick.operators.ranking import is_first, top_k
from tallywick.session import checkpoint
from tallywick.sources.outputs import JobOutput
from tallywick.sources.tables import read_table

__all__ = [
    "approximate_outlier_capping",
    "customer_price_maps",
    "retail_country_report",
    "retail_price_effects",
    "retail_quality_audit",
    "retail_top_customers",
]

_MAP_SLICES = 16


def _aggregate_by_customer_country(lines: DataFrame, amount_expr: str) -> DataFrame:
    """Aggregate by customer, country and missing-value pattern (``gaps``).

    ``rows`` includes duplicates; ``lines`` and ``cents`` are the count and sales after deduplication.
    """
    deduplicated = count_row_occurrences(lines).withColumn(
        "gaps", missing_columns(lines)
    )
    return checkpoint(
        deduplicated.groupBy("customer_id", "country", "gaps").agg(
            F.sum("copies").alias("rows"),
            F.count("*").alias("lines"),
            F.sum(cents(expr(amount_expr))).alias("cents"),
        )
    )


def _count_missing_per_column(
    patterns: Sequence[Row], columns: Sequence[str]
) -> dict[str, int]:
    return {
        name: sum(row.rows for row in patterns if name in row.gaps.split(","))
        for name in columns
    }


def retail_country_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    amount: str = "unit_price",
) -> DataFrame:
    """Aggregate complete, deduplicated lines by country, with each country's top customer by spend and by line count.

    Reports the number of rows dropped during cleaning. Ties are broken by ascending customer ID or country name.
    """
    lines = finite_or_null(read_table(spark, data_dir, "retail_lines"))
    totals = _aggregate_by_customer_country(lines, amount)
    # Safe to collect: eight columns produce at most 256 missing-value patterns.
    patterns = (
        totals.groupBy("gaps")
        .agg(F.sum("rows").alias("rows"), F.sum("lines").alias("lines"))
        .collect()
    )
    complete_patterns = [row for row in patterns if not row.gaps]
    JobOutput(spark, "retail_country_report", output_dir).report(
        missing_before=_count_missing_per_column(patterns, lines.columns),
        missing_after=_count_missing_per_column(complete_patterns, lines.columns),
        incomplete_lines_dropped=sum(row.rows for row in patterns if row.gaps),
        repeated_lines_dropped=sum(row.rows - row.lines for row in complete_patterns),
    )
    country_totals = checkpoint(
        totals.where("gaps = ''")
        .groupBy("country")
        .agg(
            F.sum("lines").alias("lines"),
            (F.sum("cents").cast("double") / 100).alias("total_sales"),
            min_by("customer_id", sort_key([-col("cents"), "customer_id"])).alias(
                "top_spender"
            ),
            (F.max("cents").cast("double") / 100).alias("top_spend"),
            min_by("customer_id", sort_key([-col("lines"), "customer_id"])).alias(
                "top_buyer"
            ),
            F.max("lines").alias("top_lines"),
        )
    )
    return country_totals.withColumns(
        {
            "is_highest": is_first(country_totals, [-col("total_sales"), "country"]),
            "is_lowest": is_first(country_totals, ["total_sales", "country"]),
        }
    )


def retail_top_customers(
    spark: SparkSession, data_dir: str, count: int = 15, amount: str = "unit_price"
) -> DataFrame:
    """Return the top customers and top customer-country pairs by sales, using complete, deduplicated lines."""
    lines = finite_or_null(read_table(spark, data_dir, "retail_lines"))
    pair_totals = _aggregate_by_customer_country(
        lines.where(~has_missing(lines)), amount
    )
    customer_totals = pair_totals.groupBy("customer_id").agg(
        expr("string(NULL) AS country"), F.sum("cents").alias("cents")
    )

    def get_top_by_sales(totals: DataFrame, scope: str) -> DataFrame:
        ranked = top_k(
            totals, [-col("cents"), "customer_id", "country"], count
        ).withColumn("scope", lit(scope))
        return ranked.selectExpr(
            "scope",
            "place",
            "customer_id",
            "country",
            "double(cents) / 100 AS total_sales",
        )

    return get_top_by_sales(customer_totals, "customer").union(
        get_top_by_sales(pair_totals, "customer_country")
    )


def retail_price_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factors: Sequence[str] = ("stock_code", "customer_id", "country"),
) -> DataFrame:
    """Estimate product, customer and country effects on unit price with a single linear model over all levels.

    Uses every line with a finite price and no missing factor, without pooling levels. A line's fitted price is the
    ``intercept`` plus the ``weight`` of each of its levels. Reports the fit's R2 and RMSE.
    """
    fit = fit_effects(
        read_table(spark, data_dir, "retail_lines"), factors, "unit_price"
    )
    JobOutput(spark, "retail_price_effects", output_dir).report(
        r2=fit.r2, rmse=fit.rmse, passes=fit.passes
    )
    weights = fit.weights.withColumnsRenamed({"rows": "lines", "mean": "mean_price"})
    return weights.withColumn("intercept", expr(double_sql(fit.intercept)))


def retail_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lines with missing values or duplicates, for inspection before they are dropped."""
    lines = read_table(spark, data_dir, "retail_lines")
    flagged_lines = count_row_occurrences(lines).where(
        has_missing(lines) | (col("copies") > 1)
    )
    return flagged_lines.select(
        *lines.columns,
        expr("copies - 1 AS extra_copies"),
        missing_columns(lines).alias("missing_columns"),
    )


def approximate_outlier_capping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and cap price outliers across all lines, using single-pass approximate quartiles."""
    lines = read_table(spark, data_dir, "retail_lines")
    fences = Fences.fit(lines, ["unit_price"], exact=False)
    return lines.select(
        "invoice_no", "stock_code", finite("unit_price").alias("unit_price")
    ).withColumns(
        {
            "q1": expr(double_sql(fences.q1[0])),
            "q3": expr(double_sql(fences.q3[0])),
            "is_outlier": fences.is_outlier("unit_price"),
            "capped_price": fences.capped("unit_price"),
        }
    )


def customer_price_maps(
    spark: SparkSession, data_dir: str, threshold: float = 10.0, count: int = 2
) -> DataFrame:
    """Map each customer's products to their latest price, and select those above ``threshold`` and the top ``count``.

    Lines are first deduplicated by customer and product. Each customer's map is built in hash buckets of the stock
    code to distribute the work across tasks. Only the entries selected from each bucket are merged.
    """
    lines = read_table(spark, data_dir, "retail_lines").where(
        isnotnull("customer_id") & all_finite(["unit_price"])
    )
    order_columns = ["invoice_date", "invoice_no", "unit_price"]
    latest_prices = get_latest_by_key(
        lines, ["customer_id", "stock_code"], order_columns, values=["unit_price"]
    )
    price_map = map_from_entries(collect_list(struct("stock_code", "unit_price")))
    product_bucket = pmod(xxhash64("stock_code"), lit(_MAP_SLICES))
    partial_maps = latest_prices.groupBy("customer_id", product_bucket).agg(
        price_map.alias("prices")
    )
    selected_entries = partial_maps.groupBy("customer_id").agg(
        F.sum(size("prices")).cast("int").alias("entries"),
        sort_array(
            flatten(collect_list(map_keys(filter_entries_above("prices", threshold))))
        ).alias("codes_above"),
        top_entries(
            map_from_entries(flatten(collect_list(top_entries("prices", count)))), count
        ).alias("top"),
    )
    return selected_entries.selectExpr(
        "* EXCEPT (top)", "top.key AS top_codes", "top.value AS top_prices"
    )
