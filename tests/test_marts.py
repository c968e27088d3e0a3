"""Tests for the marts against hand-calculated results for five orders.

o1 is a typical order delivered early. o2 has two items and two reviews, and arrives on the estimated date but is
flagged late. o3 has no review, no delivery timestamps and a free item. o4 is cancelled with no items. o5 has an unknown
customer, and its first item has an unknown seller and an untranslated category. Review r6 references an unknown order.
"""

import pytest

from parcelvoice.operators import marts
from parcelvoice.reports.reviews import summarize_ratings_by_year
from parcelvoice.sources.tables import open_core
from tests.support import assert_same_rows, write_raw

TABLES = {
    "customers": """
        c1|u1|01001|sao paulo|SP
        c2|u2|20000|rio de janeiro|RJ
        c3|u3|30000|belo horizonte|MG""",
    "sellers": """
        s1|01002|sao paulo|SP
        s2|80000|curitiba|PR""",
    "category_translation": """
        beleza|beauty
        moveis|furniture""",
    "products": """
        p1|beleza|40|300|2|500|20|10|15
        p2|moveis|35|900|1|70000|200|40|60
        p3||||||||
        p4|jogos|20|100|3|250|16|2|11""",
    "orders": """
        o1|c1|delivered|2018-01-01 10:00:00|2018-01-01 11:00:00|2018-01-03 09:00:00|2018-01-08 12:00:00|2018-01-10
        o2|c2|delivered|2018-02-01 23:50:00||2018-02-02 00:10:00|2018-02-10 15:00:00|2018-02-10
        o3|c1|delivered|2017-03-01 08:00:00||||2017-03-20
        o4|c3|canceled|2017-04-01 08:00:00||||2017-04-20
        o5|c9|delivered|2018-05-01 08:00:00||2018-05-04 08:00:00|2018-05-20 08:00:00|2018-05-15""",
    "order_items": """
        o1|1|p1|s1|2018-01-04|100|10
        o2|1|p2|s2|2018-02-02|200|30
        o2|2|p1|s1|2018-02-05|50|5.25
        o3|1|p3|s1|2017-03-05|0|8
        o5|1|p4|s9|2018-05-02|80|20
        o5|2|p1|s1|2018-05-02|20|5""",
    "order_reviews": """
        r1|o1|5||Chegou rápido|2018-01-09|2018-01-10
        r2|o2|1||Não recebi tudo|2018-02-11|2018-02-12
        r3|o2|2||não recomendo|2018-02-13|2018-02-14
        r4|o4|3|ruim||2017-04-21|2017-04-22
        r5|o5|3||NÃO RECEBI|2018-05-16|2018-05-17
        r6|o9|5||bom, sem defeito|2018-06-01|2018-06-02""",
}
SHORTAGE_TOPIC = "Warehouse (Missing Items / Quantity Shortage)"


@pytest.fixture(scope="module")
def core(spark, tmp_path_factory):
    records = {
        name: [line.strip().split("|") for line in text.strip().splitlines()]
        for name, text in TABLES.items()
    }
    return open_core(
        spark, write_raw(tmp_path_factory.mktemp("five-orders"), **records)
    )


def test_sentiment_mart(core):
    assert_same_rows(
        marts.review_sentiment(core).drop(
            "order_id", "review_score", "review_comment_message"
        ),
        [
            (
                "r1",
                14,
                "Positive",
                "Praise: Fast Delivery",
                "sao paulo",
                "SP",
                "beauty",
            ),
            ("r2", 16, "Negative", SHORTAGE_TOPIC, "rio de janeiro", "RJ", "furniture"),
            (
                "r3",
                14,
                "Positive",
                "General Appreciation",
                "rio de janeiro",
                "RJ",
                "furniture",
            ),
            ("r4", None, "Neutral", "Neutral / No Comment", "belo horizonte", "MG", ""),
            ("r5", 11, "Neutral", "Neutral / No Comment", "", "", ""),
            ("r6", 16, "Negative", "Product Quality (Defect)", "", "", ""),
        ],
    )


def test_delivery_mart(core):
    mart_df = marts.delivery_impact(core)
    assert_same_rows(
        mart_df.drop(
            "customer_id",
            "purchase_date",
            "estimated_delivery_date",
            "actual_delivery_date",
        ),
        [
            ("o1", 5, 0, -2, 2, 5, 10.0),
            ("o2", 1, 1, 0, 1, 8, 14.1),
            ("o2", 2, 1, 0, 1, 8, 14.1),
            ("o3", 0, 0, 0, 0, 0, 8000000.0),
            ("o5", 3, 1, 5, 3, 16, 25.0),
        ],
    )


def test_quality_mart(core):
    assert_same_rows(
        marts.product_seller_quality(core),
        [
            ("o1", "p1", "s1", 5, "beauty", 2, 500, 300, 4, 2.96, 20.0),
            ("o2", "p1", "s1", 1, "beauty", 2, 500, 300, 4, 2.96, 20.0),
            ("o2", "p1", "s1", 2, "beauty", 2, 500, 300, 4, 2.96, 20.0),
            ("o2", "p2", "s2", 1, "furniture", 1, 70000, 900, 1, 3.06, 100.0),
            ("o2", "p2", "s2", 2, "furniture", 1, 70000, 900, 1, 3.06, 100.0),
            ("o3", "p3", "s1", 0, "", None, None, None, 4, 2.96, 20.0),
            ("o5", "p1", "s1", 3, "beauty", 2, 500, 300, 4, 2.96, 20.0),
            ("o5", "p4", "s9", 3, "", 3, 250, 100, 1, 3.16, 100.0),
        ],
    )


def test_regional_mart(core):
    assert_same_rows(
        marts.regional_logistics(core),
        [
            ("", "", 1, 3.0, 200.0, 12.5, 50.0),
            ("MG", "belo horizonte", 1, 3.0, 0.0, 0.0, 100.0),
            ("RJ", "rio de janeiro", 1, 1.5, 400.0, 17.62, 100.0),
            ("SP", "sao paulo", 2, 2.5, 0.0, 9.0, 0.0),
        ],
    )


def test_yearly_ratings_are_sorted_by_year(core):
    assert summarize_ratings_by_year(
        core["orders"], core["order_reviews"]
    ).collect() == [(2017, 2, 3.0), (2018, 3, 2.75)]


def test_unmatched_rows_keep_nulls_without_defaults(core):
    sentiment_df = marts.review_sentiment(core, fill_defaults=False).filter(
        "review_id = 'r6'"
    )
    assert sentiment_df.select(
        "customer_city", "customer_state", "category_english"
    ).collect() == [(None, None, None)]
    delivery_df = marts.delivery_impact(core, fill_defaults=False).filter(
        "order_id = 'o3'"
    )
    assert delivery_df.select("review_score").collect() == [(None,)]
    quality_df = marts.product_seller_quality(core, fill_defaults=False).filter(
        "order_id = 'o3'"
    )
    # s1's non-null scores average 2.75, so its Bayesian rating is (4 * 2.75 + 15 * 19 / 6) / 19 = 3.08.
    unreviewed_df = quality_df.select(
        "review_score", "product_category", "seller_bayesian_rating"
    )
    assert unreviewed_df.collect() == [(None, None, 3.08)]


def test_regional_mart_without_defaults_excludes_missing_values(core):
    assert_same_rows(
        marts.regional_logistics(core, fill_defaults=False),
        [
            ("MG", "belo horizonte", 1, 3.0, 0.0, None, 0.0),
            ("RJ", "rio de janeiro", 1, 1.5, 400.0, 17.62, 100.0),
            ("SP", "sao paulo", 2, 5.0, 0.0, 9.0, 0.0),
        ],
    )


def test_bayesian_rating_without_prior_equals_mean(core):
    ratings_df = marts.seller_scorecard(core, prior_orders=0).select(
        "seller_id", "seller_bayesian_rating"
    )
    assert_same_rows(ratings_df, [("s1", 2.2), ("s2", 1.5), ("s9", 3.0)])


def test_freight_pct_is_null_only_on_division_by_zero(spark, tmp_path):
    orders = [
        [order_id, "c", "delivered", "2018-01-01", "", "", "", "2018-01-09"]
        for order_id in ("zero", "no items")
    ]
    items = [["zero", "1", "p", "s", "2018-01-04", "-0.0001", "5"]]
    mart_df = marts.delivery_impact(
        open_core(spark, write_raw(tmp_path, orders=orders, order_items=items))
    )
    assert_same_rows(
        mart_df.select("order_id", "freight_value_pct"),
        [("zero", None), ("no items", 0.0)],
    )
