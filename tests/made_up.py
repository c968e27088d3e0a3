"""Small synthetic datasets with far more data quality issues than real exports."""

from __future__ import annotations

import random
import unicodedata
import zipfile
from datetime import datetime, timedelta, timezone

from parcelvoice.functions.lexicon import PORTUGUESE
from parcelvoice.schema import ORDER_REVIEWS, ORDERS, SELLERS, TABLES
from tests.support import make_csv_export, make_zip

BAD_TIMES = [
    "",
    None,
    " ",
    "202203",
    "2022-02-30 10:15:00",
    "2022-01-01 24:00:00",
    "1969-12-31",
    "2106-01-01",
    "NA",
]
BAD_NUMBERS = ["", None, " 1", "1,5", "NaN", "Infinity", "1e999", "1d", "1\n"]
PHRASES = [
    *PORTUGUESE.negative,
    *PORTUGUESE.positive,
    *(term for topic in PORTUGUESE.topics for term in topic.terms),
    *[
        "a foto engana",
        "quero o estorno",
        "ótimo",
        "ok",
        "nada a declarar",
        'disse "sim"\\',
        "🙂",
        "loja muda",
    ]
    * 8,
]


def generate_dirty_tables(
    seed: int = 7, order_count: int = 420
) -> dict[str, list[list]]:
    """Generate raw tables with duplicate, empty-string and orphaned keys, and frequent timestamp ties."""
    rng = random.Random(seed)
    choice = rng.choice
    with_probability = lambda p: rng.random() < p

    def random_key(prefix: str, cardinality: int) -> str:
        return "" if with_probability(0.02) else f"{prefix}{rng.randrange(cardinality)}"

    def to_raw_timestamp(timestamp: datetime | None) -> str | None:
        if with_probability(0.01):
            return choice(BAD_TIMES)
        if timestamp is None:
            return choice(["", None])
        alternate_formats = [
            f"{timestamp:%Y-%m-%dT%H:%M:%S}.999Z",
            f"{timestamp - timedelta(hours=3):%Y-%m-%dT%H:%M:%S}-03:00",
            f"{timestamp:%d/%m/%Y %H:%M:%S}",
            f"{timestamp:%Y%m%d%H%M%S}",
            str(int(timestamp.replace(tzinfo=timezone.utc).timestamp())),
        ]
        return choice(alternate_formats) if with_probability(0.2) else str(timestamp)

    def add_random_offset(
        timestamp: datetime, min_days: int, max_days: int
    ) -> datetime:
        return timestamp + timedelta(hours=12 * rng.randint(2 * min_days, 2 * max_days))

    def random_amount() -> str | None:
        return (
            choice(BAD_NUMBERS)
            if with_probability(0.02)
            else choice(["0", "-2.5", "1.5e1", "+.25", "0.125", "19.75", "80", "7."])
        )

    def random_int(*typical_values: int) -> str:
        return (
            choice(["256", "70000", "-1", "3.0", "", "007", "9" * 30])
            if with_probability(0.03)
            else str(choice(typical_values))
        )

    def random_message() -> str | None:
        text = choice([" ", ", ", "\r\n"]).join(rng.sample(PHRASES, rng.randint(1, 3)))
        return choice(
            [
                None,
                "",
                " ",
                text,
                text,
                text,
                text.upper(),
                unicodedata.normalize("NFD", text),
            ]
        )

    def random_address() -> list[str]:
        return [
            choice(zip_prefixes),
            choice(cities),
            choice(["SP", "SP", "SP", "sp", "RJ", "NA", ""]),
        ]

    start = datetime(2022, 9, 1)
    zip_prefixes = ["", "1234", "99999", *(f"{1234 + i:05}" for i in range(14))]
    cities = [
        "são paulo",
        "sao paulo",
        "São Paulo ",
        unicodedata.normalize("NFD", "são paulo"),
        "rio",
        "",
    ]
    categories = ["beleza", "moveis", "jogos", "sem_nome", "vazio", "", None]
    tables: dict[str, list[list]] = {table.name: [] for table in TABLES}
    tables["category_translation"] = [
        ["beleza", "beauty"],
        ["beleza", "beauty"],
        ["moveis", "furniture"],
        ["moveis", "Home"],
        ["jogos", "games"],
        ["vazio", ""],
        ["", "nothing"],
    ]
    tables["customers"] = [
        [random_key("c", 150), random_key("u", 90), *random_address()]
        for _ in range(220)
    ]
    tables["sellers"] = [[random_key("s", 9), *random_address()] for _ in range(16)]
    tables["products"] = [
        [
            random_key("p", 25),
            choice(categories),
            random_int(9, 65535),
            random_int(0, 249, 250, 2000),
            random_int(1, 2, 4, 7),
        ]
        + [
            random_int(499, 500, 10000, 4294967295),
            random_int(200),
            random_int(255),
            choice([None, "3"]),
        ]
        for _ in range(45)
    ]
    for i, prefix in enumerate(zip_prefixes):
        for _ in range(0 if prefix == "99999" else rng.randint(1, 8)):
            point = [
                f"{-23 + i * 0.27 + choice([0, 0.05, 0.1, 0.2]):.3f}",
                f"{-46 + choice([0, 0.1, 0.25]):.3f}",
            ]
            outlier = choice(
                [
                    ["0", "-0.0"],
                    ["91", "10"],
                    ["10", "-181"],
                    ["NaN", "1"],
                    ["23.5", "46.5"],
                ]
            )
            tables["geolocation"].append(
                [prefix, *(outlier if with_probability(0.15) else point), "rio", "RJ"]
            )

    for i in range(order_count):
        order_id = "" if i < 2 else f"o{i}"
        purchased_at = start + timedelta(days=5 * rng.randrange(96))
        purchased_at += timedelta(hours=choice([0, 0, 12]))
        estimated_delivery_at = add_random_offset(purchased_at, -1, 14)
        shipped_at = add_random_offset(purchased_at, -1, 5)
        customer_id = "c1" if with_probability(0.2) else random_key("c", 160)
        for _ in range(choice([0, 1, 1, 1, 1, 1, 1, 2, 3])):
            milestones = [
                purchased_at,
                add_random_offset(purchased_at, -1, 1),
                add_random_offset(shipped_at, 0, choice([0, 0, 2])),
                add_random_offset(shipped_at, -1, 14),
                estimated_delivery_at,
            ]
            raw_timestamps = [
                to_raw_timestamp(
                    None if 0 < step < 4 and with_probability(0.15) else timestamp
                )
                for step, timestamp in enumerate(milestones)
            ]
            status = choice(
                ["delivered"] * 12
                + ["shipped", "shipped", "canceled", "unavailable", "Delivered", ""]
            )
            tables["orders"].append(
                [
                    order_id,
                    customer_id if with_probability(0.9) else random_key("c", 160),
                    status,
                    *raw_timestamps,
                ]
            )
        for _ in range(choice([0, 1, 1, 1, 2, 3, 5, 11])):
            seller_id = "s1" if with_probability(0.33) else random_key("s", 11)
            item = [
                order_id,
                random_int(1, 2, 3),
                random_key("p", 28),
                seller_id,
                to_raw_timestamp(add_random_offset(purchased_at, 1, 4)),
                random_amount(),
                random_amount(),
            ]
            tables["order_items"].append(item)
            if with_probability(0.8):
                for value in item[-2:]:
                    tables["order_payments"].append(
                        [
                            order_id,
                            random_int(*range(200)),
                            "card",
                            random_int(1, 10),
                            value,
                        ]
                    )
        for _ in range(choice([0, 1, 1, 1, 1, 2, 4])):
            answered_at = purchased_at + timedelta(
                days=choice([-1, 0, 5, 10, 10, 15, 60, 61])
            )
            review = [
                random_key("r", 900),
                order_id,
                random_int(0, 1, 1, 1, 2, 3, 4, 5, 5, 5, 6),
                choice([None, "", "ruim"]),
            ]
            tables["order_reviews"].append(
                [
                    *review,
                    random_message(),
                    to_raw_timestamp(add_random_offset(purchased_at, 0, 2)),
                    to_raw_timestamp(answered_at),
                ]
            )
    tables["order_payments"] += [
        ["unbilled", "1", "card", "1", "10"],
        ["o5", "1", "voucher", "0", "0.01"],
    ]
    tables["order_reviews"].append(
        ["early", "o9", "3", "", "", "2021-08-15", "2021-08-16"]
    )

    for _ in range(60):
        lead_id = random_key("m", 45)
        contacted_at = add_random_offset(start, 0, 300)
        raw_contacted_at = to_raw_timestamp(
            None if with_probability(0.15) else contacted_at
        )
        tables["mql"].append(
            [lead_id, raw_contacted_at, "page", choice(["ads", "unknown", "", None])]
        )
        if with_probability(0.4):
            raw_won_at = to_raw_timestamp(
                None
                if with_probability(0.15)
                else start + timedelta(days=5 * rng.randrange(60))
            )
            labels = [choice(["", None, "retail"]) for _ in range(8)]
            tables["closed_deals"].append(
                [
                    choice([lead_id, lead_id, "lost"]),
                    random_key("s", 14),
                    "a",
                    "b",
                    raw_won_at,
                    *labels,
                    random_amount(),
                ]
            )

    for records in tables.values():
        records += [list(record) for record in records if with_probability(0.06)]
        rng.shuffle(records)
    return tables


def snapshot(
    tables: dict[str, list[list]], exclude: tuple[str, ...] = ()
) -> dict[str, bytes]:
    return {
        table.file_name: make_csv_export(table, tables[table.name])
        for table in TABLES
        if table.name not in exclude
    }


def make_orders_export(**statuses: str | list[str]) -> dict[str, bytes]:
    """Build an orders CSV export with one record per order ID and status."""
    records = [
        [order_id, "c1", status, "2023-01-01", "", "", "", "soon"]
        for order_id, order_statuses in statuses.items()
        for status in (
            [order_statuses] if isinstance(order_statuses, str) else order_statuses
        )
    ]
    return {ORDERS.file_name: make_csv_export(ORDERS, records)}


def generate_dirty_drops() -> dict[str, bytes]:
    """Generate synthetic uploads covering file name edge cases, corrupt archives and malformed CSVs."""
    first_tables = generate_dirty_tables(1, 30)
    second_tables = generate_dirty_tables(2, 30)
    updated_tables = {
        name: records[3:] + second_tables[name][:5]
        for name, records in first_tables.items()
    }
    valid_zip = make_zip(snapshot(first_tables))
    bad_checksum_zip = make_zip(
        {"sellers.csv": b"seller_id\nabcdef\n"}, zipfile.ZIP_STORED
    ).replace(b"abcdef", b"abcdeX")
    reviews_file = ORDER_REVIEWS.file_name
    edge_case_reviews_csv = (
        '\ufefforder_id,review_id\r\n\r\n"o,1","a\r\n""b""\\"\nNA\n""\n x ,null'
    )
    bad_exports = {
        "sellers.csv": "seller_city\nsão\n".encode("latin-1"),
        "mql.csv": b"mql_id\n1,2\n",
    }
    return {
        "drops/steady/Funnel_1.zip": valid_zip,
        "drops/steady/Funnel_2.zip": make_zip(
            {**snapshot(second_tables), "mql.csv": b"mql_id,mql_id\n"}
        ),
        "drops/steady/Funnel_3.zip": make_zip(
            {**snapshot(updated_tables, ("mql",)), SELLERS.file_name: b"seller_id\n"}
        ),
        "drops/steady/Funnel_4.zip.tmp": b"PK",
        "drops/steady/docs/Funnel_1.zip": make_zip(
            [("docs/", b""), ("docs/a.txt", b"old"), ("docs/a.txt", b"newer")]
        ),
        "drops/counted/Funnel_10.zip": valid_zip,
        "drops/counted/Funnel_9.zip": make_zip(snapshot(second_tables)),
        "drops/statuses/Funnel_a.zip": make_zip(
            make_orders_export(stays="created", moves="created", returns="shipped")
        ),
        "drops/statuses/Funnel_b.zip": make_zip(
            make_orders_export(stays="created", moves=["shipped", "invoiced"])
        ),
        "drops/statuses/Funnel_c.zip": make_zip({"old/orders.csv": b"junk"}),
        "drops/statuses/Funnel_d.zip": make_zip(
            make_orders_export(stays="created", moves="created", returns="shipped")
        ),
        "drops/statuses/funnel_0.ZIP": make_zip(
            make_orders_export(stays="created", returns="delivered")
        ),
        "drops/emptied/Funnel_1.zip": valid_zip,
        "drops/emptied/Funnel_2.zip": b"",
        "drops/cut/Funnel_1.zip": valid_zip[: len(valid_zip) // 2],
        "drops/checksum/Funnel_1.zip": bad_checksum_zip,
        "drops/text/Funnel_1.zip": b"not an archive",
        "drops/escaping/Funnel_1.zip": make_zip(
            {**make_orders_export(a="created"), "x/../../stray.csv": b""}
        ),
        "drops/absolute/Funnel_1.zip": make_zip({"/stray.csv": b""}),
        "drops/hollow/Funnel_1.zip": make_zip({}),
        "drops/none/Funnel-1.zip": valid_zip,
        "drops/../lója 1%/Funnel_.zip": make_zip(
            {"a": b"1", "a/b": b"22", "./a": b"333", "a..b": b"", "x.gz": b"5"}
        ),
        "Funnel_top.zip": make_zip({reviews_file: edge_case_reviews_csv.encode()}),
        "drops/flawed/Funnel_1.zip": make_zip(
            {
                reviews_file: b'review_id\n"open',
                "orders.csv": b"",
                "mql.csv": b"MQL_ID\n",
            }
        ),
        "drops/flawed/Funnel_2.zip": make_zip(
            {reviews_file: b"review_id\nkept\n", **bad_exports}
        ),
    }
