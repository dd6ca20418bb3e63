"""Builders for raw source test data. All names, IDs and corrupted texts are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tests.support import create_arrow_table, at, create_df
from tiffin.sources.raw import SCHEMAS, Sources

EARLY_TS = at("2024-01-01")
BASE_TS = at("2025-03-01 12:00")


def make_order_item(
    product_id: str | None, price: object = 100, quantity: object = 1
) -> dict:
    return {
        "id": product_id,
        "name": f"Dish {product_id}",
        "price": price,
        "quantity": quantity,
    }


def make_payment_line(
    product_id: str | None,
    cost: object = 100,
    bonus_payment: object = 0,
    bonus_grant: object = 0,
) -> dict:
    amounts = {
        "price": cost,
        "product_cost": cost,
        "bonus_payment": bonus_payment,
        "bonus_grant": bonus_grant,
    }
    return {"product_id": product_id, "quantity": 1, **amounts}


class Scenario:
    """Builder that accumulates test rows for each raw table."""

    def __init__(self) -> None:
        self.tables: dict[str, list[tuple]] = {name: [] for name in SCHEMAS}

    def add(self, table: str, *values: object) -> None:
        self.tables[table].append(values)

    def restaurant(
        self,
        restaurant_id: str,
        name: str | None = "Canteen",
        saved: datetime | None = EARLY_TS,
    ) -> None:
        self.add("restaurant_docs", restaurant_id, saved, name, [])

    def user(
        self,
        user_id: str,
        login: str | None = "login",
        saved: datetime | None = EARLY_TS,
    ) -> None:
        self.add(
            "user_docs",
            user_id,
            saved,
            json.dumps({"_id": user_id, "name": f"User {user_id}", "login": login}),
        )

    def courier(
        self,
        courier_id: str | None,
        name: str | None = "Rider",
        fetched: datetime = EARLY_TS,
    ) -> None:
        self.add("courier_feed", courier_id, name, fetched)

    def order(
        self,
        order_id: str,
        *items: dict,
        restaurant: str | None = "r1",
        user: str | None = "u1",
        placed: datetime | str = BASE_TS,
        status: str | None = "CLOSED",
        saved: datetime | None = None,
    ) -> None:
        saved = saved or placed
        references = {"restaurant": {"id": restaurant}, "user": {"id": user}}
        fields = {
            "date": str(placed),
            "final_status": status,
            "order_items": items or [make_order_item("p1")],
        }
        self.add(
            "order_docs",
            order_id,
            saved,
            json.dumps(
                {"_id": order_id, **references, **fields, "update_ts": str(saved)}
            ),
        )

    def payment(
        self,
        event_id: int,
        order_id: str | None,
        *lines: dict,
        made: datetime = BASE_TS,
        account: object = 1,
    ) -> None:
        payload = {
            "user_id": account,
            "order_id": order_id,
            "product_payments": lines or [make_payment_line("p1")],
        }
        self.add(
            "bonus_outbox", event_id, made, "bonus_transaction", json.dumps(payload)
        )

    def delivery(
        self,
        order_id: str | None,
        delivery_id: str | None,
        courier_id: str | None = "c1",
        rate: int | None = 5,
        tip: object = 0,
        made: datetime | str = BASE_TS + timedelta(hours=1),
        fetched: datetime = BASE_TS + timedelta(hours=2),
    ) -> None:
        self.add(
            "delivery_feed",
            order_id,
            delivery_id,
            courier_id,
            str(made),
            rate,
            None if tip is None else Decimal(tip),
            fetched,
        )

    def sources(self, spark: SparkSession) -> Sources:
        """Return lazy sources that reflect each table's rows at the time it is read."""
        return Sources(lambda name: create_df(spark, SCHEMAS[name], self.tables[name]))

    def write(self, output_dir: Path) -> str:
        """Write each table as a Parquet source file and return the directory path."""
        output_dir.mkdir(parents=True, exist_ok=True)
        for name, records in self.tables.items():
            pq.write_table(
                create_arrow_table(SCHEMAS[name], records),
                output_dir / f"{name}.parquet",
            )
        return str(output_dir)


def make_base_scenario() -> Scenario:
    """Create a scenario with the restaurant, user and courier that other rows reference by default."""
    scenario = Scenario()
    scenario.restaurant("r1")
    scenario.user("u1")
    scenario.courier("c1")
    return scenario


def make_random_scenario(seed: int) -> Scenario:
    """Generate many versions of a few keys with coarse timestamps, so ties, conflicts and orphan rows are common."""
    rng, scenario = random.Random(seed), Scenario()

    def random_key(prefix: str, cardinality: int) -> str:
        return f"{prefix}{rng.randrange(cardinality)}"

    def maybe_corrupt(value: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.08 else value

    def random_ts() -> datetime:
        return at("2024-12-22") + timedelta(
            days=10 * rng.randrange(10), hours=rng.choice([0, 3, 23])
        )

    def random_amount() -> object:
        return maybe_corrupt(
            rng.choice([40, 250.125, "99.000015", 3000]),
            None,
            "n/a",
            "349,90",
            -500,
            9 * 10**11,
            10**15,
        )

    for rank, threshold in enumerate([0, 500, 500, 4000, None, -1]):
        scenario.add(
            "bonus_ranks",
            rank,
            f"Rank {rank}",
            Decimal(rank),
            threshold and Decimal(threshold),
        )
    for account_id in range(20):
        scenario.add(
            "bonus_users", account_id, maybe_corrupt(random_key("u", 14), None, "")
        )
    for _ in range(40):
        scenario.restaurant(
            random_key("r", 4),
            maybe_corrupt(random_key("Canteen ", 2), None, ""),
            maybe_corrupt(random_ts(), None, at("2022-01-01")),
        )
        scenario.user(
            random_key("u", 12),
            maybe_corrupt(random_key("login", 60), None, " LOGIN1 ", ""),
            maybe_corrupt(random_ts(), None),
        )
        scenario.courier(
            maybe_corrupt(random_key("c", 5), None),
            maybe_corrupt(random_key("Rider ", 2), None),
            random_ts().replace(hour=0),
        )

    order_timestamps = {f"o{number}": random_ts() for number in range(120)}
    for event_id in rng.sample(range(-3, 2000), 300):
        order_id = rng.choice(list(order_timestamps))
        product_ids = [
            maybe_corrupt(random_key("p", 4), None, "p9", "p9 ")
            for _ in range(rng.randint(1, 4))
        ]
        scenario.order(
            order_id,
            *(
                make_order_item(product_id, random_amount(), maybe_corrupt(2, "2", 1.5))
                for product_id in product_ids
            ),
            restaurant=maybe_corrupt(random_key("r", 4), None, "R1"),
            user=maybe_corrupt(random_key("u", 12), None, "nobody"),
            placed=maybe_corrupt(
                order_timestamps[order_id], "2025-02-30 10:00:00", "1970-01-01 00:00:00"
            ),
            status=maybe_corrupt(
                rng.choice(["CLOSED"] * 6 + ["CANCELLED", "OPEN"]), "closed", None
            ),
            saved=random_ts(),
        )
        lines = [
            make_payment_line(
                maybe_corrupt(product_id, "p8"),
                random_amount(),
                rng.choice([0, 10]),
                "1.234565",
            )
            for product_id in product_ids
        ]
        scenario.payment(
            event_id,
            maybe_corrupt(order_id, None, "o999"),
            *lines,
            made=random_ts(),
            account=maybe_corrupt(event_id % 9, "1"),
        )
        scenario.delivery(
            maybe_corrupt(order_id, None, order_id.upper()),
            maybe_corrupt(f"d{order_id}", None, "shared", "shared"),
            maybe_corrupt(random_key("c", 5), None, "c99"),
            maybe_corrupt(rng.choice([3, 4, 5, 5, 5, None]), 0, 6),
            maybe_corrupt(rng.choice([0, "12.30", None]), -9000, 9 * 10**11),
            maybe_corrupt(
                order_timestamps[order_id]
                + timedelta(hours=rng.randrange(4), microseconds=rng.randrange(2)),
                "soon",
            ),
            random_ts(),
        )

    for table in ("order_docs", "user_docs", "bonus_outbox"):
        records = scenario.tables[table]
        records[:] = [
            (*fields, maybe_corrupt(payload, payload[:-5], f"{payload} x", "[]", ""))
            for *fields, payload in records
        ]
    for table in (
        "order_docs",
        "user_docs",
        "restaurant_docs",
        "bonus_outbox",
        "courier_feed",
        "delivery_feed",
    ):
        scenario.tables[table] += rng.choices(scenario.tables[table], k=10)
        rng.shuffle(scenario.tables[table])
    scenario.add("bonus_outbox", 2001, random_ts(), "bonus_transaction", None)
    scenario.add(
        "load_cursors", "order_docs", '{"last_loaded_ts": "2025-02-10T03:00:00.5"}'
    )
    scenario.add("load_cursors", "bonus_outbox", '{"last_loaded_id": "17"}')
    return scenario
