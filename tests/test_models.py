"""Check deterministic models against NumPy references and evaluate trained models on holdout data."""

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelvoice.functions.dates import utc
from parcelvoice.models import delivery, demand, language, satisfaction
from parcelvoice.models.placement import place_sites, warehouse_placement
from parcelvoice.models.ratings import (
    SCORE_TERMS,
    score_drivers,
    seller_product_effects,
)
from parcelvoice.models.regression import fit_least_squares
from parcelvoice.models.themes import discover_complaint_themes
from parcelvoice.operators.facts import get_latest_orders
from parcelvoice.session import create_small_df
from parcelvoice.sources.tables import open_core
from tests.support import assert_same_rows, haversine_km, run_named_sql, write_raw

CUTOFF = pd.Timestamp(delivery.TRAIN_UNTIL)


@pytest.fixture(params=["sample_dir", "untidy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_facts(data_dir: str, name: str) -> pd.DataFrame:
    return run_named_sql(data_dir, name).to_pandas()


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_score_regression_matches_numpy(spark, data_dir):
    baskets = load_facts(data_dir, "item_facts").groupby("order_id", as_index=False)
    baskets = baskets.agg(
        item_count=("price", "size"),
        seller_count=("seller_id", "nunique"),
        freight=("freight_value", "sum"),
    )
    orders = (
        load_facts(data_dir, "order_facts")
        .dropna(subset=["is_late", "review_score"])
        .merge(baskets)
    )
    features = orders.assign(intercept=1.0, days_late=orders.days_delay.clip(lower=0))[
        ["intercept", *SCORE_TERMS]
    ]
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(features, orders.review_score)
    r_squared = 1 - residual_ss / (orders.review_score.var(ddof=0) * len(orders))
    expected = [
        (term, coef, len(orders), r_squared)
        for term, coef in zip(features.columns, coefficients)
    ]
    assert_same_rows(score_drivers(spark, data_dir), expected, tolerance=1e-8)


def test_least_squares_handles_collinear_features_and_constant_labels(spark):
    df = spark.range(10).selectExpr(
        "id AS x", "id * 2 AS twice", "0 AS zero", "3 AS same", "1 + 5 * id AS y"
    )
    fit = fit_least_squares(df, ["x", "twice", "zero", "same"], "y")
    assert fit.r_squared == pytest.approx(1)
    assert_same_rows(df.select(fit.linear_score(12)), df.selectExpr("double(y)"))
    assert fit_least_squares(df, ["x"], "same").r_squared is None


def test_seller_and_product_effects_match_reference(spark, data_dir):
    ratings = load_facts(data_dir, "item_facts")[
        ["order_id", "seller_id", "product_id"]
    ].drop_duplicates()
    ratings = ratings.query("seller_id != '' and product_id != ''")
    ratings = ratings.merge(load_facts(data_dir, "order_facts")).dropna(
        subset="review_score"
    )
    global_mean = ratings.review_score.mean()
    effects = {"seller": 0, "product": 0}
    for kind, other_kind in [("seller", "product"), ("product", "seller")] * 10:
        residuals = (ratings.review_score - global_mean - effects[other_kind]).groupby(
            ratings[f"{kind}_id"]
        )
        effects[kind] = residuals.transform("sum") / (residuals.transform("size") + 15)
    expected = [
        (
            kind,
            entity_id,
            len(group),
            group.review_score.mean(),
            global_mean + effects[kind][group.index[0]],
        )
        for kind in effects
        for entity_id, group in ratings.groupby(f"{kind}_id")
    ]
    assert_same_rows(seller_product_effects(spark, data_dir), expected)


def test_warehouse_placement_matches_weighted_kmeans(spark, data_dir):
    order_counts = (
        load_facts(data_dir, "order_facts").customer_zip.value_counts().rename("weight")
    )
    zips = (
        load_facts(data_dir, "zip_centres")
        .join(order_counts, on="zip_prefix", how="inner")
        .sort_values("zip_prefix")
    )
    points = zips[["lat", "lng"]].to_numpy()
    weights = zips.weight.to_numpy()
    sites = [points[weights.argmax()]]

    def squared_distances():
        return ((points[:, None] - np.array(sites)) ** 2).sum(axis=2)

    while len(sites) < 8 and squared_distances().min(axis=1).any():
        sites.append(points[(weights * squared_distances().min(axis=1)).argmax()])
    for _ in range(20):
        nearest = squared_distances().argmin(axis=1)
        for site_idx in set(nearest):
            sites[site_idx] = np.average(
                points[nearest == site_idx],
                axis=0,
                weights=weights[nearest == site_idx],
            )
    expected = []
    for site_idx, site in enumerate(sites):
        in_cluster = squared_distances().argmin(axis=1) == site_idx
        mean_km = np.average(
            [haversine_km(point, site) for point in points[in_cluster]],
            weights=weights[in_cluster],
        )
        expected.append(
            (
                site_idx + 1,
                *site,
                int(in_cluster.sum()),
                int(weights[in_cluster].sum()),
                mean_km,
            )
        )
    assert_same_rows(warehouse_placement(spark, data_dir), expected)


def test_site_count_is_capped_at_distinct_point_count(spark):
    points = [("b", 1.0, 1.0, 2), ("a", 5.0, 5.0, 2), ("c", 1.0, 1.0, 1)]
    sites = place_sites(
        create_small_df(
            spark, points, "zip_prefix string, lat double, lng double, weight long"
        )
    )
    assert_same_rows(sites, [(1, 5.0, 5.0, 1, 2, 0.0), (2, 1.0, 1.0, 2, 3, 0.0)])


def compute_forecasts(core) -> pd.DataFrame:
    features = delivery.build_delivery_features(core)
    return (
        delivery.predict_late_risks(features)
        .toPandas()
        .merge(delivery.delivery_forecasts(features).toPandas())
    )


def test_delivery_forecasts_beat_baselines_on_holdout_orders(spark, sample_dir):
    orders = load_facts(sample_dir, "order_facts").dropna(subset="is_late")
    median_days = orders[
        (orders.purchased_at < CUTOFF) & (orders.delivered_at < CUTOFF)
    ].delivery_days.median()
    holdout = orders.merge(compute_forecasts(open_core(spark, sample_dir)))
    assert compute_roc_auc(holdout.late_risk, holdout.is_late == 1) >= 0.62
    assert holdout.late_risk.mean() == pytest.approx(holdout.is_late.mean(), abs=0.05)
    mae, baseline_mae = (
        (pred - holdout.delivery_days).abs().mean()
        for pred in (holdout.expected_days, median_days)
    )
    assert mae <= 0.9 * baseline_mae
    assert 0.85 <= (holdout.delivery_days <= holdout.promise_days).mean() <= 0.96


def test_delivery_forecasts_cover_holdout_orders_without_target_leakage(
    spark, untidy_dir
):
    core = open_core(spark, untidy_dir)
    orders = load_facts(untidy_dir, "order_facts")
    forecasts = compute_forecasts(core)
    assert sorted(forecasts.order_id) == sorted(
        orders[orders.purchased_at >= CUTOFF].order_id
    )
    assert (
        forecasts.late_risk.between(0, 1).all()
        and forecasts.expected_days.between(0, forecasts.promise_days).all()
    )

    is_train = F.col("order_purchase_timestamp") < utc(delivery.TRAIN_UNTIL)
    outcomes = [
        "order_status",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ]
    masked = get_latest_orders(core["orders"]).withColumns(
        {name: F.when(is_train, F.col(name)) for name in outcomes}
    )
    assert_same_rows(
        compute_forecasts(core.replacing(orders=masked)).to_numpy(),
        forecasts.to_numpy(),
        tolerance=0,
    )


def test_low_score_risk_auc_and_calibration_on_holdout_reviews(spark, sample_dir):
    large_dir = str(Path(sample_dir).with_name("sf0.1"))
    risks = satisfaction.predict_low_score(spark, large_dir).toPandas()
    holdout = risks.merge(load_facts(large_dir, "order_facts")).dropna(
        subset="review_score"
    )
    assert compute_roc_auc(holdout.low_score_risk, holdout.review_score <= 2) >= 0.68
    assert holdout.low_score_risk.mean() == pytest.approx(
        (holdout.review_score <= 2).mean(), abs=0.03
    )


def test_low_score_risks_cover_holdout_deliveries_without_review_leakage(
    spark, untidy_dir
):
    core = open_core(spark, untidy_dir)
    orders = load_facts(untidy_dir, "order_facts").dropna(subset="is_late")
    risks = satisfaction.predict_low_score(spark, untidy_dir).toPandas()
    assert sorted(risks.order_id) == sorted(
        orders[orders.delivered_at >= CUTOFF].order_id
    )
    assert risks.low_score_risk.between(0, 1).all()

    is_train = F.col("review_answer_timestamp") < utc(delivery.TRAIN_UNTIL)
    train_reviews = core["order_reviews"].where(
        is_train & ~F.col("order_id").isin(list(risks.order_id))
    )
    masked_features = satisfaction.satisfaction_features(
        core.replacing(order_reviews=train_reviews)
    )
    assert_same_rows(
        satisfaction.predict_low_score_risks(masked_features),
        risks.to_numpy(),
        tolerance=0,
    )


def compute_weekly_demand(data_dir: str) -> pd.DataFrame:
    sales = load_facts(data_dir, "item_facts").merge(
        load_facts(data_dir, "order_facts")
    )
    sales["week_start"] = sales.purchased_at.dt.to_period("W").dt.start_time.dt.date
    return sales.groupby(["customer_state", "week_start"], as_index=False).agg(
        sold=("price", "size")
    )


def test_demand_forecasts_beat_trailing_year_mean(spark, sample_dir):
    large_dir = str(Path(sample_dir).with_name("sf0.1"))
    weekly = (
        demand.forecast_state_demand(spark, large_dir)
        .toPandas()
        .merge(compute_weekly_demand(large_dir), how="left")
        .fillna(0)
    )
    error, baseline_error = (
        (pred - weekly.sold).abs().sum()
        for pred in (weekly.expected_items, weekly.baseline_items)
    )
    assert error <= 0.85 * baseline_error
    assert weekly.expected_items.sum() == pytest.approx(weekly.sold.sum(), rel=0.1)


def test_every_state_with_history_has_weekly_baseline_and_forecast(spark, data_dir):
    history = compute_weekly_demand(data_dir)
    history = history[history.week_start < date(2023, 7, 3)]
    expected = [
        (
            state,
            week.date(),
            weekly.sold[weekly.week_start >= date(2022, 7, 4)].sum() / 52,
        )
        for state, weekly in history.groupby("customer_state")
        for week in pd.date_range("2023-07-03", "2023-12-25", freq="7D")
    ]
    forecasts = demand.forecast_state_demand(spark, data_dir).toPandas()
    assert_same_rows(forecasts.drop(columns="expected_items").to_numpy(), expected)
    assert forecasts.expected_items.between(0, np.inf, "left").all()


def test_demand_forecasts_ignore_future_sales_and_keep_inactive_regions(spark):
    rows = [
        ("dormant", "1999-01-01"),
        ("busy", "2023-07-02 23:59:59"),
        ("busy", "2023-07-03"),
        ("new", "2023-08-01"),
    ]
    sales = create_small_df(spark, rows, "state string, day string")
    sales = sales.withColumn("purchased_at", F.to_timestamp_ntz("day"))
    expected = [
        ("busy", date(2023, 7, 3), 1 / 52, 1.0),
        ("dormant", date(2023, 7, 3), 0.0, 0.0),
    ]
    assert_same_rows(
        demand.forecast_demand(sales, "state", "2023-07-05", horizon=1), expected
    )


def test_weekly_forecast_extrapolates_trend_and_yearly_seasonality():
    weeks = np.arange(156)
    totals = (500 + 4 * weeks) * np.where(weeks % 52 == 46, 2.5, 1)
    assert demand.forecast_weekly_totals(totals[:130], 26) == pytest.approx(
        totals[130:]
    )
    assert demand.forecast_weekly_totals(np.zeros(130), 2).tolist() == [0, 0]
    assert demand.forecast_weekly_totals(np.linspace(500, 10, 130), 26).min() == 0


def test_sentiment_model_beats_keyword_baseline_on_holdout_reviews(spark, sample_dir):
    scored = (
        language.learned_review_sentiment(spark, sample_dir)
        .toPandas()
        .query("review_score in (1, 2, 4, 5)")
    )
    model_auc = compute_roc_auc(scored.p_negative, scored.review_score <= 2)
    assert model_auc >= 0.9
    assert scored.p_negative.mean() == pytest.approx(
        (scored.review_score <= 2).mean(), abs=0.03
    )
    assert model_auc > compute_roc_auc(
        scored.sentiment_category == "Negative", scored.review_score <= 2
    )


def test_sentiment_predictions_depend_only_on_message_text(spark, untidy_dir):
    reviews = open_core(spark, untidy_dir)["order_reviews"].distinct()
    scored = language.predict_sentiment(reviews).toPandas()
    holdout = (
        load_facts(untidy_dir, "labelled_reviews")
        .drop_duplicates()
        .dropna(subset="review_comment_message")
    )
    holdout = holdout[holdout.review_answer_timestamp >= CUTOFF]
    assert_same_rows(
        scored.drop(columns="p_negative").to_numpy(),
        holdout[scored.columns[:-1]].to_numpy(),
    )
    assert scored.p_negative.between(0, 1).all()

    is_train = F.col("review_answer_timestamp") < utc(language.TRAIN_UNTIL)
    masked_score = F.when(is_train, F.col("review_score")).otherwise(1)
    masked_predictions = language.predict_sentiment(
        reviews.withColumn("review_score", masked_score)
    )
    combined = pd.concat([scored, masked_predictions.toPandas()])
    assert (combined.groupby("review_comment_message").p_negative.nunique() == 1).all()


def test_discovers_injected_complaint_themes(spark, tmp_path):
    # Synthetic reviews: two themes, filler words shared by all reviews, and a complaint covered by an existing topic.
    messages = [
        (1, f"Pois é, quero o estorno {filler}. Comprei ontem")
        for filler in ("", "já", "hoje")
    ] * 4
    messages += [
        (2, "A foto ENGANA - quero o estorno"),
        (2, "a cor engana, comprei ontem"),
        (2, "a luz engána"),
    ] * 2
    messages += [(5, "quero mais, a foto é fiel, comprei ontem e hoje")] * 30
    messages += [(1, "veio quebrado e rachado")] * 9 + [
        (1, "coisa única"),
        (1, "🙂"),
        (1, ""),
    ]
    dates = ["2023-01-01", "2023-01-02"]
    reviews = [
        [f"r{n}", "o", str(score), "", text, *dates]
        for n, (score, text) in enumerate(messages)
    ]
    themes = discover_complaint_themes(
        spark, write_raw(tmp_path, order_reviews=reviews + reviews[:5])
    )
    assert_same_rows(
        themes.drop("lift"),
        [
            (
                "estorno",
                "o estorno",
                14,
                70.0,
                16 / 14,
                "quero o estorno | quero o estorno hoje | quero o estorno ja",
            ),
            (
                "engana",
                "engana",
                6,
                30.0,
                2.0,
                "a cor engana | a foto engana | a luz engana",
            ),
        ],
    )


def test_short_keywords_are_reported_with_a_phrase(spark, tmp_path):
    # Synthetic reviews.
    messages = [(1, "outra cor")] * 6 + [(1, "a cor")] * 2 + [(5, "a outra loja")] * 20
    reviews = [
        [f"r{n}", "o", str(score), "", text, "20230101", "20230102"]
        for n, (score, text) in enumerate(messages)
    ]
    themes = discover_complaint_themes(
        spark, write_raw(tmp_path, order_reviews=reviews)
    )
    assert themes.select("keyword", "phrase", "review_count").collect() == [
        ("cor", "outra cor", 8)
    ]
