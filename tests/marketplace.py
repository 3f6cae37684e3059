"""Synthetic marketplace test data covering a wide range of data quality issues."""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tillwise.schemas import MONEY_TYPE, RECORD_TEXT_SCHEMA, SOURCES

EXPORT_SCHEMAS = {
    **{f"raw_{name}": source.schema for name, source in SOURCES.items()},
    "review_csv_records": RECORD_TEXT_SCHEMA,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    MONEY_TYPE: pa.decimal128(18, 2),
}

ORDERS = 900
CUSTOMERS = 400
PRODUCTS = 60
SELLERS = 8

# Deliberately malformed or edge-case values.
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "NaT",
    "2018-02-30 10:00:00",
    "2018-01-01 24:00:00",
    "0000-01-01 00:00:00",
    "2018-1-05 10:00:00",
    "2018-01-05 10:00:00\n",
    " 2018-01-05 10:00:00",
    "2018-01-05T10:00:00",
    "2018-01-05",
    "2017-10-15 00:30:00",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "NA",
    "NA ",
    "fine",
    ' said "no", twice ',
    "two\nlines",
    "two\r\nlines",
    "ends in \\",
    "#first\tsecond",
    "\U0001f4e6",
    "long, " * 4000,
]
CITIES = [
    None,
    "",
    "NA",
    "vila d'éxo-RUTA 2a",
    "SÃO TEÇO",
    "sa\N{COMBINING TILDE}o teço",
    " porto,  sul",
    "Ⅷ km",
]
STATES = ["aa", "AA", "AA", "Bb", "bb ", "cc", "NA", "", None]
CATEGORIES = ["toys", "toys", "tools", "Tools", "lamps", "unknown", "", None]
OTHER_STATUSES = ["shipped", "processing", "canceled", "Delivered", "delivered ", None]
STATUSES = ["delivered"] * 24 + OTHER_STATUSES
MALFORMED_RECORDS = [
    None,
    "",
    'r1,o1,5,"cut off',
    "r2,o2,5,a,b,c,d",
    'r3,o3,4,15" tv',
    'r4,"a"b',
    "r5",
]


def make_edge_case_records(seed=7):
    """Return rows by export name, with each foreign key skewed so one value has a third of the rows."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def skewed_key(prefix, count):
        return maybe_null(
            f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(count + 2)}"
        )

    def format_or_corrupt(value):
        return (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.06
            else f"{value:%Y-%m-%d %H:%M:%S}"
        )

    def make_amount():
        cents = rng.choice(
            [0, -500, 1000, 1000, 250_000, *(rng.randrange(30_000),) * 12]
        )
        return maybe_null(Decimal(cents).scaleb(-2))

    def make_measurement():
        return rng.choice(
            [None, float("nan"), 0.0, -0.0, -2.5, *(float(rng.randrange(99)),) * 9]
        )

    def make_order():
        purchased_at = datetime(2016, 11, 1) + timedelta(
            seconds=rng.randrange(540 * 86_400)
        )
        estimated_days = rng.randrange(5, 30)
        estimated_delivery = datetime.combine(
            purchased_at.date() + timedelta(estimated_days), datetime.min.time()
        )
        event_times = [
            purchased_at + timedelta(hours=rng.randrange(-5, max_hours))
            for max_hours in (48, 90, 400)
        ]
        timestamps = map(
            format_or_corrupt, [purchased_at, *event_times, estimated_delivery]
        )
        return skewed_key("c", CUSTOMERS), rng.choice(STATUSES), *timestamps

    def make_address():
        return (
            maybe_null(f"{rng.randrange(2000):05d}"),
            rng.choice(CITIES),
            rng.choice(STATES),
        )

    def make_product():
        return (
            rng.choice(CATEGORIES),
            make_measurement(),
            make_measurement(),
            make_measurement(),
            None,
        )

    def make_review():
        score = rng.choice([None, 0, 1, 2, 3, 4, 5, 5, 5, 7])
        message = rng.choice(
            EDGE_CASE_TEXTS if rng.random() < 0.1 else EDGE_CASE_TEXTS[:-1]
        )
        return (
            skewed_key("o", ORDERS),
            score,
            rng.choice(EDGE_CASE_TEXTS[:7]),
            message,
            make_timestamp(),
        )

    def make_timestamp():
        return format_or_corrupt(datetime(2018, rng.randrange(9, 13), 1))

    def make_order_item():
        ids = (
            skewed_key("o", ORDERS),
            maybe_null(rng.randrange(1, 5)),
            skewed_key("p", PRODUCTS),
            skewed_key("s", SELLERS),
        )
        return *ids, make_timestamp(), make_amount(), make_amount()

    def make_payment():
        payment_type = rng.choice(
            ["credit_card"] * 5 + ["Credit_Card", "voucher", "voucher", "", None]
        )
        return (
            skewed_key("o", ORDERS),
            maybe_null(rng.randrange(1, 3)),
            payment_type,
            maybe_null(rng.randrange(9)),
            make_amount(),
        )

    def make_geolocation():
        zip_prefix, city, state = make_address()
        return zip_prefix, make_measurement(), make_measurement(), city, state

    def make_keyed_rows(prefix, count, make_row):
        rows = [(f"{prefix}{i}", *make_row()) for i in range(count)]
        rows += [
            (skewed_key(prefix, count - 2), *make_row()) for _ in range(count // 4)
        ]
        return rows + rng.choices(rows, k=count // 8)

    def make_rows_with_duplicates(count, make_row):
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 10) + rows[:1] * (count // 2)

    def add_row_numbers(rows):
        return [(2**32 + 3 * i, *row) for i, row in enumerate(rows)]

    orders = make_keyed_rows("o", ORDERS, make_order)
    orders[0] = (
        "o0",
        "c1",
        "delivered",
        *(f"2017-03-0{day} 08:00:00" for day in (1, 2, 3, 9, 7)),
    )
    csv_records = [
        _to_csv_record(row) for row in make_keyed_rows("r", 120, make_review)
    ] + MALFORMED_RECORDS
    records = {
        "raw_orders": add_row_numbers(orders),
        "raw_customers": add_row_numbers(make_keyed_rows("c", CUSTOMERS, make_address)),
        "raw_sellers": add_row_numbers(make_keyed_rows("s", SELLERS, make_address)),
        "raw_products": add_row_numbers(make_keyed_rows("p", PRODUCTS, make_product)),
        "raw_reviews": add_row_numbers(make_keyed_rows("r", 500, make_review)),
        "raw_order_items": make_rows_with_duplicates(1800, make_order_item),
        "raw_payments": make_rows_with_duplicates(1500, make_payment),
        "raw_geolocation": make_rows_with_duplicates(60, make_geolocation),
        "review_csv_records": add_row_numbers(
            (text,) for text in rng.sample(csv_records, len(csv_records))
        ),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in records.items()}


def _to_csv_record(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def to_arrow_table(export_name, rows):
    """Convert rows to an Arrow table with the export's schema."""
    columns = [column.split() for column in EXPORT_SCHEMAS[export_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_exports(output_dir, records):
    """Write each export as two Parquet part files and return the output directory."""
    for export_name in EXPORT_SCHEMAS:
        path = output_dir / f"{export_name}.parquet"
        path.mkdir(parents=True)
        for part in range(2):
            rows = records.get(export_name, [])[part::2]
            pq.write_table(
                to_arrow_table(export_name, rows), path / f"part-{part}.parquet"
            )
    return str(output_dir)
