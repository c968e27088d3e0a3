"""Reports on payment reconciliation and order outcomes by payment method."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.functions.measures import band_from, first_match, percent_true
from parcelvoice.functions.text import ascii_lower
from parcelvoice.operators import facts
from parcelvoice.sources.tables import open_core

INSTALMENT_BOUNDS = (0, 2, 6, 12)


def find_payment_mismatches(
    items: DataFrame, payments: DataFrame, tolerance_cents: int = 1
) -> DataFrame:
    """Return orders whose total payments differ from their total item prices plus freight.

    Both inputs are deduplicated and summed in integer cents. A sum that overflows 64 bits is null, and the
    comparison for that order falls back to the unrounded amounts.
    """

    def to_cents_sql(column: str) -> str:
        return f"try_cast(rint({column} * 100) AS bigint)"

    def sum_cents(column: str) -> Column:
        return F.expr(
            f"if(count({column}) = count({column}_amount), try_sum({column}), null) AS {column}_cents"
        )

    billed = items.distinct().selectExpr(
        "order_id",
        f"try_add({to_cents_sql('price')}, {to_cents_sql('freight_value')}) AS billed",
        "price + freight_value AS billed_amount",
    )
    paid = payments.distinct().selectExpr(
        "order_id",
        f"{to_cents_sql('payment_value')} AS paid",
        "payment_value paid_amount",
    )
    totals = (
        billed.unionByName(paid, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            sum_cents("billed"),
            sum_cents("paid"),
            F.sum("billed_amount").alias("billed"),
            F.sum("paid_amount").alias("paid"),
        )
    )
    exact_diff_cents = F.expr(
        "try_subtract(nvl2(paid, paid_cents, 0), nvl2(billed, billed_cents, 0))"
    )
    diff_cents = F.coalesce(exact_diff_cents, (F.col("paid") - F.col("billed")) * 100)
    mismatch_type = first_match(
        [
            (F.isnull("billed"), "no_items"),
            (F.isnull("paid"), "no_payment"),
            (diff_cents > tolerance_cents, "overpaid"),
            (diff_cents < -tolerance_cents, "underpaid"),
        ]
    )
    classified = totals.withColumns(
        {"gap_cents": exact_diff_cents, "finding": mismatch_type}
    )
    return classified.filter("finding IS NOT NULL").drop("billed", "paid")


@job
def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payments do not match what was billed."""
    core = open_core(spark, data_dir)
    return find_payment_mismatches(core["order_items"], core["order_payments"])


def summarize_outcomes_by_payment_method(
    orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate orders by the type and instalment band of their largest payment, excluding unpaid orders."""
    largest_payment = F.min(
        F.struct(-F.col("payment_value"), "payment_type", "payment_installments")
    )
    payments_by_order = (
        payments.distinct()
        .withColumn("payment_type", ascii_lower("payment_type"))
        .groupBy("order_id")
        .agg(largest_payment.alias("largest"), F.sum("payment_value").alias("paid"))
    )
    instalment_band = band_from(
        F.col("largest.payment_installments"), INSTALMENT_BOUNDS
    )
    return (
        orders.join(payments_by_order, "order_id")
        .groupBy("largest.payment_type", instalment_band.alias("min_installments"))
        .agg(
            F.count("*").alias("order_count"),
            F.avg("paid").alias("avg_paid"),
            percent_true(F.col("order_status") == "canceled").alias("canceled_pct"),
            percent_true(F.col("is_late") == 1).alias("late_pct"),
            F.avg("review_score").alias("avg_score"),
        )
    )


@job
def payment_method_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order value, cancellations, lateness and scores by payment method and number of instalments."""
    core = open_core(spark, data_dir)
    return summarize_outcomes_by_payment_method(
        facts.order_facts(core), core["order_payments"]
    )
