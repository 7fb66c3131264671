"""Ad and campaign performance jobs: click-through rate (CTR), cost per click (CPC) and derived metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, when

from tallywick.functions.columns import holds, sort_key, text_at
from tallywick.functions.numeric import round_half_even, safe_divide, clamped_mean
from tallywick.functions.recode import Band, band_label
from tallywick.operators.cleaning import count_row_occurrences, summarise_quality
from tallywick.operators.joins import global_aggregate, percent_of_total
from tallywick.operators.profiling import approximate_percentiles, box_statistics
from tallywick.operators.ranking import with_competition_rank, is_first, top_k_rank
from tallywick.operators.reshaping import columns_of_kind, melt_finite
from tallywick.session import checkpoint
from tallywick.sources.outputs import JobOutput
from tallywick.sources.tables import read_table

__all__ = [
    "ad_efficiency_rank",
    "ad_metrics_export",
    "approximate_quantiles",
    "campaign_benchmarks",
    "campaign_box_statistics",
    "campaign_mean_ratios",
    "campaign_metric_leaders",
    "campaign_scorecard",
    "cheap_ad_selection",
]

MEASURES = ["clicks", "impressions", "cost"]

# Account-level business rules: the CTR thresholds for pausing and scaling up, and the maximum acceptable CPC.
LOW_CTR = 0.01
HIGH_CTR = 0.05
HIGH_CPC = 10

# Number of decimal places for each published ratio.
DECIMAL_PLACES = {"ctr": 4, "cpc": 2, "cpm": 2}


def _ratio_columns(on_zero: float | None = None) -> dict[str, Column]:
    return {
        "ctr": safe_divide("clicks", "impressions", on_zero),
        "cpc": safe_divide("cost", "clicks", on_zero),
    }


def with_ad_metrics(ads_df: DataFrame) -> DataFrame:
    """Add rounded ``ctr``, ``cpc`` and ``cpm`` (cost per thousand impressions). Division by zero yields 0."""
    ratios = {
        **_ratio_columns(on_zero=0.0),
        "cpm": safe_divide("cost", "impressions", 0.0) * 1000,
    }
    return ads_df.withColumns(
        {
            name: round_half_even(ratio, DECIMAL_PLACES[name])
            for name, ratio in ratios.items()
        }
    )


def build_campaign_scorecard(
    ads_df: DataFrame, low_ctr: float = LOW_CTR, high_ctr: float = HIGH_CTR
) -> DataFrame:
    """Return the totals, ratios, spend share and recommendations for each non-null campaign."""
    sum_exprs = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in MEASURES]
    totals_df = ads_df.where("campaign IS NOT NULL").groupBy("campaign").agg(*sum_exprs)
    campaigns_df = checkpoint(
        totals_df.withColumns(_ratio_columns()).withColumn(
            "efficiency_score", safe_divide("ctr", "cpc")
        )
    )
    score = col("efficiency_score")
    cost_desc = -col("cost")
    return campaigns_df.withColumns(
        {
            "spend_share": percent_of_total(campaigns_df, "cost"),
            "to_scale": is_first(
                campaigns_df, [-score, cost_desc, "campaign"], among=score.isNotNull()
            ),
            "to_pause": is_first(
                campaigns_df, [score, cost_desc, "campaign"], among=score.isNotNull()
            ),
            "ctr_action": band_label(
                "ctr",
                [Band("pause", low_ctr), Band("review", high_ctr, closed=True)],
                "scale",
            ),
        }
    )


def campaign_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate ads by campaign, and flag one campaign to scale up and one to pause.

    Ratios are computed from campaign totals. Efficiency is CTR divided by CPC, with ties broken by higher cost.
    The summary is also exported as CSV.
    """
    summary_df = build_campaign_scorecard(read_table(spark, data_dir, "ads"))
    JobOutput(spark, "campaign_scorecard", output_dir).csv(
        "campaign_summary", summary_df
    )
    return summary_df


def ad_metrics_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check ads for missing values and content duplicates, add rounded ratios and export the result as CSV."""
    output = JobOutput(spark, "ad_metrics_export", output_dir)
    ads_df = read_table(spark, data_dir, "ads")
    enriched_df = with_ad_metrics(ads_df)
    output.report(
        quality=lambda: summarise_quality(count_row_occurrences(ads_df.drop("ad_id"))),
        export=lambda: output.csv("ad_metrics", enriched_df),
    )
    return enriched_df


def _average_by_campaign(ads_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the ad count (``ads``) and ``avg_<metric>`` columns for each non-null campaign.

    Values are scaled to integers before averaging so that equal means are not separated by floating-point error.
    """

    def build_avg_expr(metric: str) -> Column:
        scale_factor = 10 ** DECIMAL_PLACES.get(metric, 0)
        return expr(
            f"avg(rint({metric} * {scale_factor})) / {scale_factor} AS avg_{metric}"
        )

    return (
        ads_df.where("campaign IS NOT NULL")
        .groupBy("campaign")
        .agg(count("*").alias("ads"), *map(build_avg_expr, metrics))
    )


def campaign_mean_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ad-level ratios by campaign, rank the top two campaigns and flag the most wasteful one.

    These means are unweighted, whereas the scorecard weights ads by volume.
    """
    campaigns_df = checkpoint(
        _average_by_campaign(
            with_ad_metrics(read_table(spark, data_dir, "ads")), ["ctr", "cpc"]
        )
    )
    ctr, cpc = col("avg_ctr"), col("avg_cpc")
    has_ratios = ctr.isNotNull() & cpc.isNotNull()
    return campaigns_df.withColumns(
        {
            "best_place": top_k_rank(
                campaigns_df, [-ctr, cpc, "campaign"], 2, has_ratios
            ),
            "wasteful": is_first(campaigns_df, [-cpc, ctr, "campaign"], has_ratios),
        }
    )


def campaign_metric_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaigns with the highest and lowest mean for each ad measure and ratio."""
    ads_df = with_ad_metrics(read_table(spark, data_dir, "ads").drop("ad_id"))
    metrics = columns_of_kind(ads_df, "numeric")
    means_df = melt_finite(
        _average_by_campaign(ads_df, metrics),
        [f"avg_{metric}" for metric in metrics],
        keep=["campaign"],
    )
    return means_df.groupBy(text_at(metrics, "feature").alias("metric")).agg(
        min_by("campaign", sort_key([-col("value"), "campaign"])).alias("top_campaign"),
        F.max("value").alias("top_mean"),
        min_by("campaign", sort_key(["value", "campaign"])).alias("bottom_campaign"),
        F.min("value").alias("bottom_mean"),
    )


def campaign_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare campaigns with the pooled ratios and the mean campaign CTR, and rank them for budget allocation.

    A campaign is flagged as ``wasting`` if it has both a lower CTR and a higher CPC than the account overall.
    Ads with a null campaign form a single group.
    """
    totals_df = (
        read_table(spark, data_dir, "ads")
        .groupBy("campaign")
        .agg(*[F.sum(name).alias(name) for name in MEASURES])
    )
    campaigns_df = checkpoint(totals_df.withColumns(_ratio_columns()))
    ctr = col("ctr")
    cpc = col("cpc")
    efficiency = safe_divide("ctr", "cpc")
    pooled_ctr = global_aggregate(
        campaigns_df, safe_divide(F.sum("clicks"), F.sum("impressions"))
    )
    above_pooled_cpc = holds(
        cpc
        > global_aggregate(campaigns_df, safe_divide(F.sum("cost"), F.sum("clicks")))
    )
    has_null_ratio = ctr.isNull() | cpc.isNull()
    ranked_df = with_competition_rank(
        campaigns_df, [efficiency.isNull(), -efficiency], "efficiency_rank"
    )
    ranked_df = with_competition_rank(
        ranked_df, [has_null_ratio, -ctr, cpc], "budget_rank"
    )
    return ranked_df.select(
        "campaign",
        "ctr",
        "cpc",
        holds(ctr > pooled_ctr).alias("above_pooled_ctr"),
        holds(ctr > global_aggregate(campaigns_df, clamped_mean("ctr"))).alias(
            "above_mean_ctr"
        ),
        above_pooled_cpc.alias("costlier"),
        holds(above_pooled_cpc & (ctr < pooled_ctr)).alias("wasting"),
        when(efficiency.isNotNull(), col("efficiency_rank")).alias("efficiency_rank"),
        when(~has_null_ratio, col("budget_rank")).alias("budget_rank"),
    )


def ad_efficiency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Globally rank ads with no null measures by CTR, then CPC, and flag above-average CTR and wasted spend."""
    ads_df = read_table(spark, data_dir, "ads").where(
        " AND ".join(f"{name} IS NOT NULL" for name in MEASURES)
    )
    metrics_df = ads_df.withColumns(_ratio_columns(on_zero=0.0)).drop(
        "clicks", "impressions"
    )
    return with_competition_rank(
        metrics_df, [-col("ctr"), "cpc"], "efficiency_rank", rescan=True
    ).withColumns(
        {
            "above_mean_ctr": col("ctr")
            > global_aggregate(metrics_df, clamped_mean("ctr")),
            "wasting": (col("ctr") < LOW_CTR) | (col("cpc") > HIGH_CPC),
        }
    )


def cheap_ad_selection(
    spark: SparkSession,
    data_dir: str,
    cost_below: int = 250,
    ctr_above: float = 0.02,
    watchlist: Sequence[str] = ("Tavzelbri_Retarget", "Osgritho_Reach"),
) -> DataFrame:
    """Select low-cost ads that exceed the CTR threshold or belong to a campaign on the watchlist."""
    ctr = safe_divide("clicks", "impressions", on_zero=0.0)
    low_cost_df = read_table(spark, data_dir, "ads").where(col("cost") < cost_below)
    return low_cost_df.select(
        col("ad_id").alias("id"),
        "campaign",
        "cost",
        ctr.alias("ctr"),
        holds(ctr > ctr_above).alias("engaging"),
        holds(col("campaign").isin(*watchlist)).alias("watched"),
    ).where("engaging OR watched")


def campaign_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outlier count) of ad cost for each campaign."""
    return box_statistics(
        read_table(spark, data_dir, "ads").where("campaign IS NOT NULL"),
        "cost",
        ["campaign"],
    )


def approximate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of clicks, impressions and cost in a single pass, with bounded rank error."""
    return approximate_percentiles(
        read_table(spark, data_dir, "ads"), MEASURES, [1, 5, 25, 50, 75, 95, 99]
    )
