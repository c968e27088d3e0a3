"""Test period-over-period change reports on hand-built rows with known results."""

from datetime import date

from parcelvoice.reports.changes import decompose_score_change, compute_monthly_drift
from parcelvoice.session import create_small_df
from tests.support import assert_same_rows

JANUARY, FEBRUARY, MARCH, APRIL, OCTOBER = (
    date(2023, month, 1) for month in (1, 2, 3, 4, 10)
)


def test_mean_decline_is_attributed_to_mix_effect_when_all_segments_improve(spark):
    q1_rows = [(JANUARY, "good", 4.0)] * 3 + [(JANUARY, "poor", 1.0)]
    q2_rows = [(APRIL, "good", 4.5)] + [(APRIL, "poor", 1.5)] * 3
    rows_after_gap = [(OCTOBER, "good", 5.0)]
    scores_df = create_small_df(
        spark,
        q1_rows + q2_rows + rows_after_gap,
        "quarter date, segment string, review_score double",
    )
    effects_df = decompose_score_change(
        scores_df.selectExpr("*", "'state' AS dimension")
    )
    assert_same_rows(
        effects_df.groupBy("quarter").sum("mix_effect", "score_effect"),
        [(APRIL, -1.5, 0.5)],
    )


def test_drift_flags_only_shifted_month_against_trailing_year_baseline(spark):
    shifts = {JANUARY: 0, FEBRUARY: 0, MARCH: 300, date(2024, 4, 1): 0}
    records = [
        ("price", month, float(value + shift))
        for month, shift in shifts.items()
        for value in range(-500, 500)
    ]
    records += [
        ("zeros", JANUARY, 0.0),
        ("zeros", FEBRUARY, -0.0),
        ("zeros", FEBRUARY, None),
    ]
    records += [("extremes", JANUARY, -1e308), ("extremes", date(2024, 1, 1), 1e308)]
    expected = [
        ("price", JANUARY, 1000, 0, None, False),
        ("price", FEBRUARY, 1000, 1000, 0.0, False),
        ("price", MARCH, 1000, 2000, 0.3, True),
        ("price", date(2024, 4, 1), 1000, 0, None, False),
        ("zeros", JANUARY, 1, 0, None, False),
        ("zeros", FEBRUARY, 1, 1, 0.0, False),
        ("extremes", JANUARY, 1, 0, None, False),
        ("extremes", date(2024, 1, 1), 1, 1, 1.0, False),
    ]
    assert_same_rows(
        compute_monthly_drift(
            create_small_df(spark, records, "measure string, month date, value double")
        ),
        expected,
    )
