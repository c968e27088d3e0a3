"""Tests that sketch-based estimates match exact results within their stated error bounds."""

import re
import unicodedata
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from parcelvoice.reports.delivery import STAGES, approx_delivery_percentiles
from parcelvoice.reports.regions import approx_regional_reach
from parcelvoice.reports.wording import approx_complaint_phrases, find_frequent_bigrams
from tests.support import run_named_sql


@pytest.fixture(params=["sample_dir", "untidy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_regional_reach(spark, data_dir):
    items = (
        run_named_sql(data_dir, "item_facts")
        .to_pandas()
        .merge(run_named_sql(data_dir, "order_facts").to_pandas())
    )
    items["month"] = items.purchased_at.dt.to_period("M").dt.start_time.dt.date
    expected = {}
    for group_cols in (["customer_state", "month"], ["customer_state"], ["month"], []):
        for values, group in items.groupby(group_cols) if group_cols else [((), items)]:
            group_key = dict(zip(group_cols, values))
            distinct_counts = [
                len(set(group[key]) - {""})
                for key in ("order_id", "buyer_id", "seller_id")
            ]
            expected[group_key.get("customer_state"), group_key.get("month")] = (
                len(group),
                distinct_counts,
            )

    actual = approx_regional_reach(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for state, month, item_count, *estimates in actual:
        expected_count, distinct_counts = expected[state, month]
        assert (item_count, estimates) == (
            expected_count,
            pytest.approx(distinct_counts, rel=0.05, abs=1),
        )


def test_delivery_percentiles(spark, data_dir):
    orders = run_named_sql(data_dir, "order_facts").to_pandas().dropna(subset="is_late")
    expected = {}
    for stage, (start, end) in STAGES.items():
        durations = orders.assign(
            seconds=(orders[end] - orders[start]).dt.total_seconds()
        ).query("seconds >= 0")
        for state, group in [(None, durations), *durations.groupby("customer_state")]:
            expected[stage, state] = group.seconds

    actual = approx_delivery_percentiles(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for stage, state, count, *estimates in actual:
        seconds = expected[stage, state]
        assert count == len(seconds) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert np.sum(seconds < estimate) <= (quantile + 0.001) * count + 1
            assert np.sum(seconds <= estimate) >= (quantile - 0.001) * count - 1


def test_complaint_phrases(spark, data_dir):
    counts, totals = Counter(), Counter()
    for review in run_named_sql(data_dir, "labelled_reviews").to_pylist():
        if review["sentiment_category"] == "Negative":
            text = unicodedata.normalize(
                "NFC", review["review_comment_message"] or ""
            ).lower()
            for bigram in pairwise(re.findall(r"[^\W\d_]+", text)):
                counts[review["customer_feedback_topic"], " ".join(bigram)] += 1
                totals[review["customer_feedback_topic"]] += 1

    actual = approx_complaint_phrases(spark, data_dir).collect()
    frequent = {key for key, count in counts.items() if count >= 0.01 * totals[key[0]]}
    assert frequent and frequent <= {row[:2] for row in actual}
    for topic, phrase, estimate, total in actual:
        assert total == totals[topic] and counts[topic, phrase] >= 0.005 * total
        assert estimate == pytest.approx(counts[topic, phrase], abs=0.0025 * total)


def test_finds_frequent_bigram_when_vocabulary_exceeds_sketch_capacity(spark):
    unique_words = "translate(concat(id, ' ', id), '0123456789', 'kkwxyzqjhg')"
    reviews_df = spark.range(0, 60_000, 1, 3).selectExpr(
        f"if(id % 99 = 0, 'loja muda', {unique_words}) AS review_comment_message",
        "1 AS review_score",
    )
    (actual,) = find_frequent_bigrams(reviews_df).collect()
    assert actual[1:] == ("loja muda", pytest.approx(607, abs=150), 60_000)
