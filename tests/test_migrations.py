"""Tests for schema evolution: adding columns to a populated order table."""

from decimal import Decimal

from tests.scenario import BASE_TS
from tests.support import create_df, rows
from tiffin.plans.migrations import ORDER_LOG, log_delivered_orders


def test_existing_orders_get_default_tip_and_new_orders_keep_null(spark, warehouse):
    def make_orders(*keys):
        return create_df(
            spark, ORDER_LOG.columns, [(key, "CLOSED", BASE_TS) for key in keys]
        )

    warehouse.table(ORDER_LOG).upsert(make_orders("old"))
    schema = (
        "order_key string, courier_id string, delivery_id string, tip_sum decimal(14,2)"
    )
    deliveries_df = create_df(
        spark,
        schema,
        [("delivered", "c1", "d1", Decimal(30)), ("old", "c1", "d0", Decimal(5))],
    )
    for _ in range(2):
        log_df = log_delivered_orders(
            warehouse, make_orders("delivered", "undelivered"), deliveries_df
        )
        expected = [
            ("delivered", "c1", 30),
            ("old", None, 0),
            ("undelivered", None, None),
        ]
        assert rows(log_df, "order_key", "courier_id", "tip_sum") == expected
    assert warehouse.table(ORDER_LOG).last_load == 2
