"""Small shop datasets for tests. All customers, addresses and orders are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohortloom.sources.schemas import (
    CSV_ARCHIVE,
    CSV_FILES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SCHEMAS,
)

at = datetime.fromisoformat


def to_decimal(amount):
    return None if amount is None else Decimal(amount)


def make_order(
    order_id,
    customer_id,
    purchased_at,
    status="delivered",
    approved_at=None,
    shipped_at=None,
):
    return (
        order_id,
        customer_id,
        status,
        purchased_at,
        approved_at,
        shipped_at,
        None,
        None,
    )


def item(order_id, item_id, price, freight, product_id="p1", seller_id="s1"):
    return (
        order_id,
        item_id,
        product_id,
        seller_id,
        None,
        to_decimal(price),
        to_decimal(freight),
    )


def make_payment(
    order_id, sequence_number, amount, payment_type="voucher", installments=1
):
    return (order_id, sequence_number, payment_type, installments, to_decimal(amount))


def make_review(order_id, score, answered_at=None, review_id="r1"):
    return (review_id, order_id, score, None, None, None, answered_at)


EXAMPLE_SHOP = {
    ORDERS: [
        make_order("o1", "c1", at("2017-10-01 10:00:00")),
        make_order("o2", "c2", at("2018-01-09 23:00:00"), "canceled"),
        make_order("o3", "c3", at("2017-12-01 00:00:00")),
        make_order("o4", "c4", at("2017-12-01 00:00:01"), "canceled"),
        make_order("o5", "c5", at("2018-01-10 01:00:00"), "created"),
        make_order("o6", "c9", at("2017-11-15 12:00:00")),
    ],
    CUSTOMERS: [
        ("c1", "A", "01037", "sao paulo", "SP"),
        ("c2", "A", "20000", "rio de janeiro", "RJ"),
        ("c3", "B", "30100", "belo horizonte", "MG"),
        ("c4", "C", "80010", "curitiba", "PR"),
        ("c5", "D", "40020", "salvador", "BA"),
    ],
    ITEMS: [
        *(item("o1", item_id, "21.33", "15.10") for item_id in (1, 2, 3)),
        item("o2", 1, "40.00", "10.00"),
        item("o3", 1, "10.00", "2.00"),
        item("o3", 3, "10.00", "2.50"),
        item("o6", 1, "5.00", "1.50"),
    ],
    PAYMENTS: [
        make_payment("o1", 1, "100.00"),
        make_payment("o1", 2, "9.29"),
        make_payment("o2", 1, "52.00"),
        make_payment("o4", 1, "0.00"),
        make_payment("o6", 1, "6.00"),
    ],
    REVIEWS: [
        *(make_review("o1", score) for score in (4, 4, 4, 5)),
        *(make_review("o2", score) for score in (4, 4, 5)),
        *(make_review("o3", score) for score in (1, 1, 1, 2)),
        make_review("o4", 1),
    ],
}


def messy(nb_orders=600, seed=7):
    """Generate a dirty dataset heavily skewed towards one person, one customer ID and one order."""
    rng = random.Random(seed)
    shop = {name: [] for name in SCHEMAS}

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def sample_amount():
        typical_amount = Decimal(round(rng.lognormvariate(8, 1))) / 100
        return maybe_null(
            rng.choice([typical_amount] * 6 + ["0.00", "6.50", "7.50", "-12.25"])
        )

    def sample_positions(max_count):
        return range(1, rng.choice([0, 1, 1, 1, 1, 2, max_count]) + 1)

    for i in range(nb_orders):
        order_id = f"o{i}"
        customer_id = "c0" if i % 11 == 0 else f"c{i}"
        purchased_at = at("2017-01-01") + timedelta(hours=rng.randrange(14_000))
        status = rng.choice(
            ["delivered"] * 4 + ["processing", "Processing ", "canceled"]
        )
        if i % 41 != 40:
            status_timestamps = maybe_null(purchased_at), maybe_null(purchased_at)
            shop[ORDERS].append(
                make_order(
                    order_id, customer_id, purchased_at, status, *status_timestamps
                )
            )
        if i % 37 != 36:
            person_id = "guest" if i % 3 == 0 else rng.choice("aZéＡ😀") + str(i % 170)
            city = rng.choice(["são joão", "sa\u0303o joa\u0303o", "São João", " ", ""])
            address = (
                maybe_null(f"0{rng.randrange(4)}100"),
                maybe_null(city),
                maybe_null(rng.choice(["QB", "ZV"])),
            )
            shop[CUSTOMERS].append((f"c{i}", person_id, *address))
        for position in range(1, 300) if i == 1 else sample_positions(5):
            product_and_seller = f"p{min(rng.randrange(45), 29)}", maybe_null(
                f"s{rng.randrange(4)}"
            )
            row = item(
                order_id,
                2 * position - 2,
                sample_amount(),
                sample_amount(),
                *product_and_seller,
            )
            shop[ITEMS] += [row] * rng.choice([1, 1, 1, 2])
        for position in sample_positions(4):
            payment_terms = maybe_null(
                rng.choice(["voucher", "credit_card"])
            ), maybe_null(rng.randrange(1, 9))
            row = make_payment(order_id, position, sample_amount(), *payment_terms)
            shop[PAYMENTS] += [row] * rng.choice([1] * 9 + [2])
        for _ in sample_positions(4):
            answered_at = maybe_null(
                purchased_at + timedelta(days=rng.randrange(-60, 200))
            )
            score = maybe_null(rng.choice([5, 5, 5, 5, 4, 4, 1, -2]))
            shop[REVIEWS].append(
                make_review(order_id, score, answered_at, f"r{rng.randrange(500)}")
            )
    return shop


def create_arrow_table(name, rows):
    schema = {**SCHEMAS, CSV_ARCHIVE: CSV_FILES}[name]
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_shop(folder, shop):
    for name in (*SCHEMAS, CSV_ARCHIVE):
        pq.write_table(
            create_arrow_table(name, shop.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)
