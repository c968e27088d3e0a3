"""Tests for report business logic on small synthetic marketplace datasets."""

import math
import random
from datetime import datetime, timedelta

import pytest

from parcelvoice.functions.measures import binomial_tail
from parcelvoice.reports.delivery import promise_accuracy
from parcelvoice.reports.payments import payment_reconciliation
from parcelvoice.reports.products import faulty_products
from parcelvoice.reports.reviews import score_by_answer_timing
from tests.support import assert_same_rows, write_raw


@pytest.mark.parametrize(
    "hits, rate",
    [(0, 0.3), (1, 0.01), (5, 0.5), (30, 0.1), (40, 0.9), (3, 1.0), (3, 0.0)],
)
def test_binomial_tail_matches_direct_sum(hits, rate):
    expected = sum(
        math.comb(40, k) * rate**k * (1 - rate) ** (40 - k) for k in range(hits, 41)
    )
    assert binomial_tail(hits, 40, rate) == pytest.approx(expected, rel=1e-9, abs=0)


def test_detects_injected_faulty_product_in_random_catalogue(spark, tmp_path):
    rng = random.Random(1)
    sales = [
        (f"p{n % 2_000}", "quebrado" if rng.random() < 0.03 else "ok")
        for n in range(30_000)
    ]
    # A complaint that also mentions delivery still counts as a defect complaint.
    sales += [("planted", "a entrega veio com DEFEITO")] * 9 + [("planted", "ok")] * 11
    items = [
        [f"o{n}", "1", product, "s", "2023-01-01", "1", "1"]
        for n, (product, _) in enumerate(sales)
    ]
    reviews = [
        ["r", f"o{n}", "1", "", text, "2023-01-01", "2023-01-01"]
        for n, (_, text) in enumerate(sales)
    ]
    report = faulty_products(
        spark, write_raw(tmp_path, order_items=items, order_reviews=reviews)
    )
    assert report.filter("is_faulty").select(
        "product_id", "defect_orders"
    ).collect() == [("planted", 9)]


def test_low_scores_are_grouped_by_delivery_status_at_survey_time(spark, tmp_path):
    outcomes = [
        ("delivered", "2023-01-04", 5),
        ("delivered", "2023-01-06", 1),
        ("delivered", "2023-01-07", 4),
    ]
    outcomes += [
        ("shipped", "", 2),
        ("canceled", "", 1),
        ("unavailable", "", 1),
        ("delivered", "", 3),
    ]
    orders, reviews = [], []
    for n, (status, delivered_at, score) in enumerate(outcomes):
        orders.append(
            [f"o{n}", "c", status, "2023-01-01", "", "", delivered_at, "2023-01-10"]
        )
        reviews.append(
            [
                "r",
                f"o{n}",
                str(score),
                "",
                "Não recebi" * (score == 2),
                "2023-01-05",
                "2023-01-12",
            ]
        )
    report = score_by_answer_timing(
        spark, write_raw(tmp_path, orders=orders, order_reviews=reviews)
    )
    assert_same_rows(
        report.drop("avg_score", "low_score_pct"),
        [
            ("arrived_on_time", "arrived_on_time", 1, 0, 0),
            ("waiting_not_due", "arrived_on_time", 2, 1, 0),
            ("waiting_not_due", "waiting_overdue", 1, 1, 1),
            ("called_off", "called_off", 2, 2, 0),
            ("delivery_time_unknown", "delivery_time_unknown", 1, 0, 0),
        ],
    )


def test_spare_days_is_largest_reduction_within_ten_percent_late_rate(spark, tmp_path):
    rng = random.Random(2)
    promised = datetime(2023, 2, 1)
    arrivals = [promised - timedelta(hours=rng.randrange(-24, 600)) for _ in range(500)]
    orders = [
        [f"o{n}", "c", "delivered", "20230101", "", "", str(ts), str(promised)]
        for n, ts in enumerate(arrivals)
    ]
    report = promise_accuracy(spark, write_raw(tmp_path, orders=orders)).first()

    def compute_late_pct(days_earlier: int) -> float:
        return sum(ts > promised - timedelta(days_earlier) for ts in arrivals) / 5

    assert report.late_pct == pytest.approx(compute_late_pct(0))
    assert (
        compute_late_pct(report.spare_days)
        <= 10
        < compute_late_pct(report.spare_days + 1)
    )


def test_payment_reconciliation_reports_overflowing_amounts_without_failing(
    spark, tmp_path
):
    prices = [
        ("huge", "1e17"),
        ("huge", "1"),
        ("sum", "6e16"),
        ("sum", "7e16"),
        ("fine", "5"),
        ("short", "6"),
    ]
    items = [
        [order, "1", "p", "s", "2023-01-01", price, "0"] for order, price in prices
    ]
    payments = [[order, "1", "card", "1", "5"] for order, _ in prices]
    assert_same_rows(
        payment_reconciliation(
            spark, write_raw(tmp_path, order_items=items, order_payments=payments)
        ),
        [(order, None, 500, None, "underpaid") for order in ("huge", "sum")]
        + [("short", 600, 500, -100, "underpaid")],
    )
