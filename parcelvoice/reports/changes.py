"""Period-over-period reports: decomposition of mean score changes and distribution drift detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.functions.dates import truncate_to_period
from parcelvoice.operators import facts
from parcelvoice.operators.joins import join_lookup
from parcelvoice.operators.marts import get_primary_category
from parcelvoice.operators.ordered import compute_running_totals
from parcelvoice.session import materialize
from parcelvoice.sources.tables import open_core

BASELINE_MONTHS = 12
# The KS distance must exceed the 5% critical value by this margin, or large samples would flag every month.
DRIFT_MARGIN = 0.05
KOLMOGOROV_95_PERCENT = 1.36
# Running totals use log-scale blocks, each with a width of about 1/64 of its values' magnitude.
BLOCKS_PER_LOG_UNIT = 64


def decompose_score_change(scores: DataFrame) -> DataFrame:
    """Decompose each ``quarter``'s change in mean ``review_score`` by ``segment`` within each ``dimension``.

    ``mix_effect`` comes from a change in the share of a segment that scores above or below the previous mean, and
    ``score_effect`` from a change in its score. Within a dimension, they sum to the total change. A segment present in
    only one of the two quarters has only a mix effect. Each quarter is compared only with the previous calendar quarter.
    """
    keys = ["quarter", "dimension", "segment"]
    aggregated = scores.groupBy(*keys).agg(
        F.expr("struct(count(*) AS orders, sum(review_score) AS points) AS cell")
    )
    exploded = aggregated.selectExpr(
        "dimension",
        "segment",
        "cell",
        "posexplode(array(quarter, add_months(quarter, 3)))",
    )
    quarter_pairs = exploded.groupBy(
        F.col("col").alias("quarter"), "dimension", "segment"
    ).agg(
        *(
            F.expr(f"sum(if(pos = {lag}, cell.{metric}, 0)) AS {prefix}{metric}")
            for lag, prefix in enumerate(("", "previous_"))
            for metric in ("orders", "points")
        )
    )
    window = Window.partitionBy("quarter", "dimension")
    totals = {
        f"all_{name}": F.sum(name).over(window)
        for name in ("orders", "previous_orders", "previous_points")
    }
    comparable_pairs = quarter_pairs.withColumns(totals).filter(
        "all_orders > 0 AND all_previous_orders > 0"
    )
    ratios = {
        "share": F.try_divide("orders", "all_orders"),
        "avg_score": F.try_divide("points", "orders"),
        "previous_share": F.try_divide("previous_orders", "all_previous_orders"),
        "previous_score": F.try_divide("previous_points", "previous_orders"),
    }
    share = F.col("share")
    previous_share = F.col("previous_share")
    score = F.coalesce("avg_score", "previous_score")
    previous_score = F.coalesce("previous_score", "avg_score")
    previous_mean = F.try_divide("all_previous_points", "all_previous_orders")
    return comparable_pairs.withColumns(ratios).select(
        *keys,
        *ratios,
        (
            (share - previous_share) * ((score + previous_score) / 2 - previous_mean)
        ).alias("mix_effect"),
        ((score - previous_score) * (share + previous_share) / 2).alias("score_effect"),
    )


def compute_monthly_drift(
    values: DataFrame,
    baseline_months: int = BASELINE_MONTHS,
    margin: float = DRIFT_MARGIN,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance of ``value`` from prior months, per ``measure`` and ``month``.

    Nulls are excluded, and a month without a baseline has a null distance. Values are aggregated into a histogram before
    being exploded into later months, and both CDFs are computed block by block, so no task sorts a whole month.
    """
    keys = ["measure", "month"]
    histogram = materialize(
        values.filter("value IS NOT NULL").groupBy(*keys, "value").count(),
        "monthly-values",
    )

    def explode_month_lags(counts: DataFrame) -> DataFrame:
        return counts.selectExpr(
            "*", f"explode(sequence(0, {baseline_months})) AS lag"
        ).withColumns(
            {
                "month": F.add_months("month", F.col("lag")),
                "own": F.expr("if(lag = 0, count, 0)"),
                "baseline": F.expr("if(lag > 0, count, 0)"),
            }
        )

    sizes = (
        explode_month_lags(histogram.groupBy(*keys).agg(F.sum("count").alias("count")))
        .groupBy(*keys)
        .agg(
            F.sum("own").alias("value_count"), F.sum("baseline").alias("baseline_count")
        )
        .filter("value_count > 0")
    )
    block = F.floor(F.signum("value") * F.log1p(F.abs("value")) * BLOCKS_PER_LOG_UNIT)
    cum_counts = compute_running_totals(
        explode_month_lags(histogram), keys, "value", block, ["own", "baseline"]
    )
    cdf_diff = F.expr(
        "abs((own_before + own) / value_count - try_divide(baseline_before + baseline, baseline_count))"
    )
    distances = (
        join_lookup(cum_counts, sizes, keys, "inner")
        .groupBy(*sizes.columns)
        .agg(F.max(cdf_diff).alias("distance"))
    )
    critical_value = KOLMOGOROV_95_PERCENT * F.expr(
        "sqrt(try_divide(1D, value_count) + try_divide(1D, baseline_count))"
    )
    return distances.withColumn(
        "drifted", F.coalesce(F.col("distance") > margin + critical_value, F.lit(False))
    )


@job
def score_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose quarterly mean score changes into mix and score effects by state, category and delivery outcome."""
    core = open_core(spark, data_dir)
    orders = (
        facts.order_facts(core)
        .filter("review_score IS NOT NULL")
        .join(get_primary_category(core), "order_id", "left")
    )
    segments = {
        "state": F.col("customer_state"),
        "category": F.coalesce("category_english", F.lit("")),
        "delivery": F.expr(
            "CASE is_late WHEN 1 THEN 'late' WHEN 0 THEN 'on_time' ELSE 'not_completed' END"
        ),
    }
    orders = orders.withColumns(
        {"quarter": truncate_to_period("purchased_at", "quarter"), **segments}
    )
    return decompose_score_change(
        orders.unpivot(
            ["quarter", "review_score"], list(segments), "dimension", "segment"
        )
    )


@job
def monthly_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months whose price, freight, delivery time or score distributions drift from the trailing 12 months."""

    def unpivot(df: DataFrame, *measures: str) -> DataFrame:
        double_columns = {name: F.col(name).cast("double") for name in measures}
        with_month = df.withColumns(
            {"month": truncate_to_period("purchased_at", "month"), **double_columns}
        )
        return with_month.unpivot("month", measures, "measure", "value")

    core = open_core(spark, data_dir)
    orders = facts.order_facts(core)
    item_values = unpivot(
        facts.build_item_facts(core["order_items"], orders, "purchased_at"),
        "price",
        "freight_value",
    )
    return compute_monthly_drift(
        item_values.union(
            unpivot(orders, "review_score", "delivery_days", "days_delay")
        )
    )
