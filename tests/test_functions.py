"""Tests for column expressions on boundary and invalid values. Corrupted values are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from parcelvoice.functions import lexicon
from parcelvoice.functions.conversions import (
    empty_to_null,
    parse_value,
    cast_within_range,
)
from parcelvoice.functions.dates import days_between, late_flag, seconds_between, utc
from parcelvoice.functions.geo import great_circle_km
from parcelvoice.functions.measures import band_from, round2
from parcelvoice.functions.text import (
    ascii_lower,
    byte_length,
    composed_lower,
    unaccented_lower,
    build_bigrams,
    words,
)
from parcelvoice.operators.core import rejected_rows, to_core
from parcelvoice.operators.reviews import label_reviews
from parcelvoice.schema import DECIMAL, ORDER_PAYMENTS, TIME, U8
from parcelvoice.session import create_small_df
from tests.support import settings

SAMPLE_TIMESTAMP = datetime(2018, 1, 2, 3, 4, 5)
TIMESTAMP_CASES = {
    **dict.fromkeys(["2018-01-02", "02/01/2018", "20180102"], datetime(2018, 1, 2)),
    **dict.fromkeys(
        [
            "2018-01-02 03:04:05",
            "2018-01-02T03:04:05.9999999999Z",
            "02/01/2018 03:04:05",
        ],
        SAMPLE_TIMESTAMP,
    ),
    **dict.fromkeys(
        [
            "2018-01-02T00:04:05-03:00",
            "2018-01-02 08:34:05.5+05:30",
            "2018-01-02T02:34:05-00:30",
        ],
        SAMPLE_TIMESTAMP,
    ),
    **dict.fromkeys(["20180102030405", "1514862245"], SAMPLE_TIMESTAMP),
    "999999999": datetime(2001, 9, 9, 1, 46, 39),
    "2024-02-29": datetime(2024, 2, 29),
    "2022-09-11 00:30:00": datetime(2022, 9, 11, 0, 30),
    "1969-12-31T21:00:00-03:00": datetime(1970, 1, 1),
    "2105-12-31 23:59:59": datetime(2105, 12, 31, 23, 59, 59),
    **dict.fromkeys(
        [
            None,
            "",
            " ",
            "soon",
            "201801",
            "2018-1-2",
            " 2018-01-02",
            "2018-01-02\n",
            "٢٠١٨-01-02",
        ]
    ),
    **dict.fromkeys(
        [
            "2018-01-02Z",
            "2018-01-02 03:04",
            "2018-01-02 03:04:05.",
            "02/01/2018T03:04:05",
        ]
    ),
    **dict.fromkeys(
        [
            "2023-02-29",
            "31/13/2022",
            "2018-01-02 24:00:00",
            "2018-01-02 23:59:60",
            "20181301",
        ]
    ),
    **dict.fromkeys(
        [
            "1969-12-31 23:59:59",
            "2106-01-01",
            "9999999999",
            "0000-00-00",
            "2018-01-02T03:04:05+24:00",
        ]
    ),
}


def make_converter(column_type):
    return lambda text: cast_within_range(parse_value(text, column_type), column_type)


@pytest.fixture
def apply(spark):
    def evaluate(function, values, data_type="string"):
        input_df = create_small_df(
            spark, ([value] for value in values), f"value {data_type}"
        ).repartition(1)
        return dict(input_df.select("value", function(F.col("value"))).collect())

    return evaluate


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("zone", ["UTC", "America/Santiago"])
def test_timestamp_parsing(spark, apply, zone, ansi):
    with settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        assert apply(make_converter(TIME), TIMESTAMP_CASES) == TIMESTAMP_CASES


def test_integer_parsing(apply):
    expected = {"0": 0, "200": 200, "255": 255, "0" * 30 + "7": 7}
    expected |= dict.fromkeys(
        ["256", "-1", "+1", "40.0", "abc", "", " 1", "1\n", "١", "9" * 30, None]
    )
    assert apply(make_converter(U8), expected) == expected


def test_decimal_parsing(apply):
    expected = {"12.5": 12.5, "-.5": -0.5, "+7.": 7.0, "1.5E+2": 150.0, "0": 0.0}
    expected |= dict.fromkeys(
        [
            "12,50",
            "NaN",
            "Infinity",
            "-1e999",
            "1d",
            "0x10",
            ".",
            "1e",
            "1.2.3",
            " 1",
            "",
            None,
        ]
    )
    assert apply(make_converter(DECIMAL), expected) == expected


@pytest.mark.parametrize(
    "function, expected",
    [
        (empty_to_null, {"": None, " ": " ", "null": "null", None: None}),
        (byte_length, {"não": 4, "": 0, None: None}),
        (ascii_lower, {"NÃO": "nÃo", None: None}),
        (composed_lower, {"NÃO": "não", None: None}),
        (unaccented_lower, {"SÃO": "sao", "ação": "acao", None: None}),
        (
            lambda text: build_bigrams(words(text)),
            {"não, 2 é🙂bom": ["não é", "é bom"], "só": [], "10": []},
        ),
    ],
)
def test_text_functions(apply, function, expected):
    assert apply(function, expected) == expected


def test_round2_rounds_half_to_even(apply):
    expected = {17.625: 17.62, 17.375: 17.38, 1.015: 1.01, -0.125: -0.12, None: None}
    assert apply(round2, expected, "double") == expected


def test_bands_include_their_lower_bound(apply):
    expected = {0: 0, 49: 0, 50: 50, 9999: 200, None: -1}
    assert (
        apply(lambda value: band_from(value, [0, 50, 200]), expected, "int") == expected
    )


def test_date_differences_use_calendar_days_and_ignore_dst(spark):
    timestamps_df = spark.range(1).select(
        utc("2022-09-10 23:50:00").alias("a"), utc("2022-09-11 00:10:00").alias("b")
    )
    diffs_df = timestamps_df.select(
        days_between("a", "b"),
        days_between("b", "a"),
        seconds_between("a", "b"),
        late_flag("b", "a"),
        late_flag("a", "a"),
    )
    assert diffs_df.first() == (1, -1, 1200, 1, 0)


def test_great_circle_distances(spark):
    coordinates = [
        (10.0, 20.0, 10.0, 20.0),
        (0.0, 179.5, 0.0, -179.5),
        (12.0, 0.0, -12.0, 180.0),
        (None, 0.0, 0.0, 0.0),
    ]
    distances_df = create_small_df(
        spark, coordinates, "a double, b double, c double, d double"
    ).select(great_circle_km(*"abcd"))
    assert [km for (km,) in distances_df.collect()] == [
        0,
        pytest.approx(111.194927),
        pytest.approx(20015.0868),
        None,
    ]


def labels(spark, reviews, rules=lexicon.PORTUGUESE):
    labelled_df = label_reviews(
        create_small_df(
            spark, reviews, "review_comment_message string, review_score smallint"
        ),
        rules,
    )
    return {row[:2]: row[2:] for row in labelled_df.collect()}


def test_sentiment_keywords_take_precedence_over_score(spark):
    expected = {(f"x{term}x", 5): "Negative" for term in lexicon.NEGATIVE_TERMS}
    expected |= {(f"x{term}x", 1): "Positive" for term in lexicon.POSITIVE_TERMS}
    assert {
        review: actual[0] for review, actual in labels(spark, expected).items()
    } == expected


def test_keyword_matching_does_not_handle_negation_or_normalize_accents(spark):
    expected = {
        ("não recomendo", 1): ("Positive", "General Appreciation"),
        ("bom, sem defeito", 5): ("Negative", "Product Quality (Defect)"),
        ("entregue com DEFEITO", 3): ("Negative", "Logistics (Delay)"),
        ("falta o cabo", 4): ("Negative", "Warehouse (Wrong Delivery)"),
        ("veio apenas um", 2): (
            "Negative",
            "Warehouse (Missing Items / Quantity Shortage)",
        ),
        ("antes do prazo", 4): ("Positive", "Praise: Fast Delivery"),
        ("maravilhoso", 10): ("Positive", "Praise: Product Quality"),
        ("NÃO RECEBI, ótimo, 1000", 3): ("Neutral", "Neutral / No Comment"),
        (None, 0): ("Negative", "Other Complaints (Rating-based)"),
        ("ok " * 20_000 + "ruim", 5): ("Negative", "Other Complaints (Rating-based)"),
    }
    assert labels(spark, expected) == expected


def test_custom_lexicon(spark):
    english = lexicon.Lexicon(
        ("didn't (ever)",), (), (lexicon.Topic("Negative", "Lost", ("arrive",)),)
    )
    expected = {
        ("Didn't (ever) arrive", 5): ("Negative", "Lost"),
        ("ruim", 5): ("Positive", None),
    }
    assert labels(spark, expected, english) == expected


@pytest.fixture
def payments(spark):
    records = [("good", "1", "", "0", "-1.5"), ("bad", "256", "card", "", "1,5")]
    return create_small_df(spark, records, ORDER_PAYMENTS.staging_schema.simpleString())


def test_rejected_rows_keep_raw_values_and_list_all_violations(payments):
    assert to_core(payments, ORDER_PAYMENTS).collect() == [("good", 1, "", 0, -1.5)]
    violations = [
        ("payment_sequential", "256", "too_large"),
        ("payment_installments", "", "missing"),
        ("payment_value", "1,5", "unreadable"),
    ]
    assert rejected_rows(payments, ORDER_PAYMENTS).collect() == [
        ("bad", "256", "card", "", "1,5", violations)
    ]


def test_on_error_modes_nullify_invalid_values_or_raise(payments):
    assert to_core(payments, ORDER_PAYMENTS, "null").collect()[1] == (
        "bad",
        None,
        "card",
        None,
        None,
    )
    assert (
        to_core(payments.filter("order_id = 'good'"), ORDER_PAYMENTS, "raise").count()
        == 1
    )
    with pytest.raises(
        SparkRuntimeException, match="order_payments.*payment_sequential.*256"
    ):
        to_core(payments, ORDER_PAYMENTS, "raise").collect()
    with pytest.raises(ValueError, match="on_error"):
        to_core(payments, ORDER_PAYMENTS, "ignore")
