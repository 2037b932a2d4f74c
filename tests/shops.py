"""Small retail datasets for tests. All names, codes and corrupted records are synthetic."""

import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from basketwise.schemas import DATASET_TABLES

NAN, INFINITY = float("nan"), float("inf")
CSV_HEADER = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
)

# Small enough to calculate every expected value by hand.
SAMPLE_INVOICE_LINES = [
    ("500001", "10001", "RED MUG", 2, "2010-11-01 09:00:00", 2.5, 1.0, "UK"),
    ("500001", "10001", "RED MUG", 2, "2010-11-01 09:00:00", 2.5, 1.0, "UK"),
    ("500001", "10002A", "BLUE MUG", 1, "2010-11-01 09:00:00", 4.0, 1.0, "UK"),
    ("500002", "10001", "RED MUG", 4, "2011-01-10 00:05:00", 2.5, 1.0, "UK"),
    ("C500003", "10001", "RED MUG", -2, "2011-01-20 10:00:00", 2.5, 1.0, "UK"),
    ("500004", "10003", None, 10, "2010-11-15 12:00:00", 1.2, 2.0, "France"),
    ("500005", "10001", "MUG, RED", 2, "2011-01-09 23:55:00", 2.5, 2.0, "Spain"),
    ("500006", "10002A", "BLUE MUG", 5, "2010-12-01 08:00:00", 4.0, 3.0, "UK"),
    ("500007", "10003", None, 1, "2010-12-01 15:00:00", 1.2, 4.0, "UK"),
    ("500008", "10001", "RED MUG", 3, "2010-12-05 10:00:00", 2.5, None, "UK"),
    ("500009", "10002A", "BLUE MUG", -1, "2010-12-20 10:00:00", 4.0, 5.0, "UK"),
    ("500010", "10001", "RED MUG", 1, "2010-11-20 10:00:00", 0.0, 6.0, "France"),
]

# Maps each CSV record to its rejection reason, or None if it is valid.
CSV_RECORDS = {
    "1,007,MUG,2,2024-01-05 10:00:00,2.5,12.0,UK": None,
    '2, 8 ,"MUG, 12"" \\",-3,2024-01-05 10:00:00,.5,12.0,"Marrowe, Republic of"': None,
    '"3","","W\\HANDLE","4","2024-03-10 02:30:00","1.","7",ПОДАРОК 🎁': None,
    ",,,,,,,": None,
    "#4,9,MUG,+9223372036854775807,,0,13,UK": None,
    "C5,9,MUG,-1,2024-01-05 10:00:00,1,13,UK": None,
    " ": "shape",
    "6,9,MUG,1,2024-01-05 10:00:00,1": "shape",
    "6,9,MUG,1,2024-01-05 10:00:00,1,13,UK,extra": "shape",
    '6,9,MUG,1,2024-01-05 10:00:00,1,13,"Marrowe, Rep': "shape",
    '6,9,12" RULER,1,2024-01-05 10:00:00,1,13,UK': "shape",
    '6,9,"MUG"S,x,2024-01-05 10:00:00,1,13,UK': "shape",
    CSV_HEADER: "quantity",
    "7,9,MUG,1.5,pending,x,13,UK": "quantity",
    "7,9,MUG,9223372036854775808,,1,13,UK": "quantity",
    '7,9,MUG,1,2024-01-05 10:00:00,"2,95",13,UK': "price",
    "7,9,MUG,1,2024-01-05 10:00:00,NaN,13,UK": "price",
    "7,9,MUG,1,2024-01-05 10:00:00,1,1d,UK": "customer_id",
    "7,9,MUG,1,2024-01-05 10:00:00,1, 13,UK": "customer_id",
    "8,9,MUG,1,2024-02-30 10:00:00,1,13,UK": "invoice_date",
    'C8,9,"A,B",1,1/5/2024 10:00,1,,UK': "invoice_date",
}


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def write_dataset(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for name, schema in DATASET_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def line(
    customer: int,
    code: str | None,
    quantity: int | None = 1,
    day: int = 0,
    **overrides: object,
) -> tuple:
    """Build a warehouse invoice line with a default unit price of 1."""
    values = {
        "invoice": f"{customer}-{day}",
        "stock_code": code,
        "description": None,
        "quantity": quantity,
        "invoice_date": datetime(2023, 1, 1) + timedelta(days=day),
        "price": Decimal(1),
        "customer_id": customer,
        "country": "UK",
        "total_price": None if quantity is None else Decimal(quantity),
    }
    return tuple((values | overrides).values())


@contextmanager
def stopping_in(owner: object, name: str, after_calls: int = 0) -> Iterator[None]:
    """Patch a function to simulate a crash after ``after_calls`` calls, and assert that the block is interrupted."""
    original = getattr(owner, name)
    allowed_calls = iter(range(after_calls))

    def call_or_raise(*args: object, **kwargs: object) -> object:
        if next(allowed_calls, None) is None:
            raise InterruptedError
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, call_or_raise), pytest.raises(InterruptedError):
        yield


THEMES = ("garden", "kitchen", "nautical", "party", "winter")


def make_themed_invoice_lines() -> tuple[list[tuple], list[tuple]]:
    """Return training and held-out invoice lines for 200 customers who each prefer one of five themes.

    Two purchases from the preferred theme are held out per customer.
    """
    rng = random.Random(7)
    train_lines = []
    held_out_lines = []
    for customer in range(200):
        preferred_products = rng.sample(range(customer % 5, 100, 5), 12)
        for index, product in enumerate([*preferred_products, rng.randrange(100)]):
            description = f"{THEMES[product % 5]} GIFT OF THE YEAR no{product}"
            quantity = rng.randint(1, 6)
            day = rng.randrange(300)
            purchase = line(
                customer, f"P{product}", quantity, day, description=description
            )
            (held_out_lines if index < 2 else train_lines).append(purchase)
    return train_lines, held_out_lines


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, ties, near-identical strings and data skew.

    One customer accounts for about a third of the invoice lines.
    """
    rng = random.Random(3)
    pick = rng.choice
    # The last two codes sort in opposite orders by code point and by UTF-16 code unit.
    codes = [
        *(f"0{number}" for number in range(10, 22)),
        "",
        "010 ",
        "a",
        "A",
        'x,"y"\\',
        "two\r\nlines",
        "ﬁ",
        "🎁",
    ]
    words = [
        "RED",
        "red",
        "Mug",
        "of",
        "THE",
        "1½",
        "no_7",
        "x",
        "CAFÉS",
        "ПОДАРОК",
        "Straße",
        "tin,",
        "青い",
    ]
    descriptions = [None, "", " ", "of the", "tin mug " * 400]
    descriptions += [" ".join(rng.choices(words, k=4)) for _ in range(9)]
    timestamps = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 10, 31, 23, 59, 59, 999_999),
        datetime(2023, 11, 1),
        None,
    ]
    timestamps += [
        datetime(2022, 11, 1) + timedelta(hours=rng.randrange(12_000))
        for _ in range(25)
    ]
    invoices = [None, "", "c1", " C2", *map(str, range(100, 130))]
    countries = [None, "UK", "UK", "UK ", "uk", "Île"]
    quantities = [None, 0, -2, 1, 1, 2, 3, 5000]

    lines = []
    for _ in range(400):
        quantity, price = pick(quantities), pick(
            [None, Decimal(0), Decimal("-1.5"), Decimal("0.0001"), Decimal(2)]
        )
        total = None if quantity is None or price is None else quantity * price
        customer = pick([7, rng.randrange(-2, 30), rng.randrange(30)])
        lines.append(
            (
                pick(invoices),
                pick([None, *codes]),
                pick(descriptions),
                quantity,
                pick(timestamps),
                price,
                customer,
            )
            + (pick(countries), total)
        )
    lines += (
        rng.sample(lines, 30)
        + [line(8, "010")] * 40
        + [line(9, code) for code in codes]
    )
    lines += [
        line(2**40, "wordless"),
        line(31, "011"),
        line(32, "011"),
        (*[None] * 6, 33, None, None),
    ]

    date_strings = [
        None,
        "",
        "pending",
        "2024-02-30 10:15:00",
        "2024-01-01 24:00:00",
        "2024-1-1 10:00:00",
    ]
    date_strings += [" 2024-01-01 10:00:00", "2024-01-01 10:00:00\n"]
    date_strings += ["3/10/2024 2:30", "02/09/2024 07:05", "2/30/2024 1:00"]
    date_strings += [
        f"{timestamp:%Y-%m-%d %H:%M:%S}" for timestamp in timestamps if timestamp
    ]
    raw_lines = [
        (
            pick([*invoices[::2], "C9", "900", "901"]),
            pick([None, "new", "New", "newer", *codes]),
            pick(descriptions),
        )
        + (
            pick(quantities),
            pick(date_strings),
            pick([None, NAN, INFINITY, 1e20, 0.0, 1.00005, -1.00005, 2.5, 0.1]),
        )
        + (
            pick([None, NAN, -INFINITY, 2.5, -2.5, 7.0, 7.0, float(rng.randrange(40))]),
            pick(countries),
        )
        for _ in range(300)
    ]
    raw_lines += (
        rng.sample(raw_lines, 40)
        + [("8-0", "010", None, 1, "2023-01-01 00:00:00", 1.0, 8.0, "UK")] * 2
    )
    raw_lines += [
        ("902", "010", None, 1, None, price, 8.0, None)
        for price in (1.00001, 1.00002, 0.0, -0.0)
    ]

    def make_vector() -> list[float]:
        return pick(
            [[0.0] * 4, *([rng.randint(-2, 2) / 4 for _ in range(4)] for _ in range(5))]
        )

    terms = ["red", "mug", "tin", "1½", "подарок", "unused"]
    features = [
        [
            {"term": term, "weight": pick([0.25, 0.5])}
            for term in rng.sample([*terms, "lost"], 2)
        ]
        for _ in range(8)
    ]
    requests = [
        (request, timestamps[0], customer, pick([None, -1, 0, 1, 3, 2**31 - 1]))
        for request in range(12)
        for customer in {7, pick([None, 9, 999]), rng.randrange(30)}
    ]
    return {
        "invoice_lines": lines,
        "raw_invoice_lines": raw_lines,
        "invoice_csv_lines": [
            *(
                ("a.csv", line_number, text)
                for line_number, text in enumerate([CSV_HEADER, "", *CSV_RECORDS], 1)
            ),
            *(
                ("_b c.csv", line_number, text)
                for line_number, text in enumerate([CSV_HEADER, *CSV_RECORDS], 1)
            ),
            ("header only.csv", 1, CSV_HEADER),
        ],
        "customer_factors": [
            (customer, model, make_vector())
            for customer in (*range(25), 77)
            for model in ("als", "bpr", "x")
        ],
        "product_factors": [
            (code, model, make_vector())
            for code in codes[1:]
            for model in ("als", "bpr", "y")
        ],
        "hybrid_customers": [
            (customer, pick([0.0, -0.5]), make_vector())
            for customer in (*range(25), 77)
        ],
        "hybrid_products": [(code, pick([[], *features])) for code in codes[2:]],
        "hybrid_terms": [
            (term, 1 + rng.random(), pick([0.0, 0.25]), make_vector()) for term in terms
        ],
        "past_recommendations": [
            (customer, model, pick(codes), pick([0.1 + 0.2, -1e-300, 1e22, 0.0]), rank)
            for customer in (*range(0, 30, 2), 7, 99)
            for model in ("als", "hybrid", "Hybrid")
            for rank in rng.sample(range(9), rng.randrange(8))
        ],
        "recommendation_requests": requests + requests[::4],
        "stop_words": [("of",), ("the",)],
    }
