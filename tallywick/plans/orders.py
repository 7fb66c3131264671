"""Customer spend reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, min_by, when

from tallywick.functions.columns import holds, sort_key
from tallywick.functions.numeric import cents, clamped_mean
from tallywick.operators.joins import (
    lookup_join,
    global_aggregate,
    with_group_aggregates,
)
from tallywick.operators.ranking import top_k_rank
from tallywick.session import checkpoint
from tallywick.sources.outputs import JobOutput
from tallywick.sources.tables import read_table

__all__ = ["customer_order_report"]


def customer_order_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate spend by customer and nation, flag customers with no orders or above-mean spend, and rank the top two.

    Mean spend excludes customers with no orders. Reports the largest order and how much it exceeds the mean order.
    """
    order_cents = cents("o_totalprice")
    spend_df = (
        read_table(spark, data_dir, "orders")
        .groupBy(col("o_custkey").alias("c_custkey"))
        .agg(
            count("*").alias("order_count"),
            count(order_cents).alias("amounts"),
            F.sum(order_cents).alias("cents"),
            F.max(order_cents).cast("double").alias("largest"),
        )
    )
    nations_df = read_table(spark, data_dir, "nation").selectExpr(
        "n_nationkey AS c_nationkey", "n_name"
    )
    customer_nations_df = lookup_join(
        read_table(spark, data_dir, "customer"), nations_df, ["c_nationkey"], "left"
    )
    customers_df = checkpoint(
        customer_nations_df.select("c_custkey", "n_name")
        .join(spend_df, "c_custkey", "left")
        .fillna(0, ["order_count", "cents"])
    )

    largest_order_sort_key = when(
        isnotnull("largest"), sort_key([-col("largest"), "c_custkey"])
    )
    summary_df = customers_df.agg(
        min_by("c_custkey", largest_order_sort_key).alias("largest_order_customer"),
        expr("max(largest) / 100 AS largest_order"),
        expr(
            "(max(largest) - try_divide(double(sum(cents)), sum(amounts))) / 100 AS largest_minus_mean_order"
        ),
    )
    JobOutput(spark, "customer_order_report", output_dir).report(
        **summary_df.first().asDict()
    )

    has_orders = col("order_count") > 0
    spend_cents = col("cents").cast("double")
    return with_group_aggregates(
        customers_df, ["n_name"], nation_cents=F.sum("cents")
    ).select(
        "c_custkey",
        "n_name",
        "order_count",
        (~has_orders).alias("never_ordered"),
        expr("double(cents) / 100 AS total_spend"),
        expr("largest / 100 AS largest_order"),
        expr("double(nation_cents) / 100 AS nation_spend"),
        holds(
            spend_cents
            > global_aggregate(
                customers_df.where(has_orders), clamped_mean(spend_cents)
            )
        ).alias("above_mean"),
        top_k_rank(customers_df, [-col("cents"), "c_custkey"], 2, has_orders).alias(
            "top_place"
        ),
    )
