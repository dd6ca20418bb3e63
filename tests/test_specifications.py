"""Compare every query expressible in SQL against its SQL specification, run in DuckDB."""

import pytest

from tests.scenario import Scenario, make_random_scenario
from tests.support import at, run_in_background, normalize_rows, rows, run_sql
from tiffin.catalog import QUERIES
from tiffin.sql_specs import get_sql_spec

# Queries whose SQL spec has a different name. Dimension specs omit the surrogate key.
SQL_NAMES = {
    "stg_restaurants": "latest_restaurants",
    "dm_users": "known_users",
    "dm_restaurants": "known_restaurants",
    "dm_timestamps": "known_timestamps",
    "dm_couriers": "known_couriers",
    "dm_deliveries": "known_deliveries",
    "dm_products": "known_products",
    "dm_orders": "known_orders",
    "warehouse_full_run": "payout_register",
    "stream_order_upsert": "order_headers",
    "stream_product_sales": "fct_product_sales",
    "stream_settlement_report": "settlement_report",
    "stream_courier_ledger": "courier_ledger",
    "stream_warehouse_run": "payout_register",
    "stream_payment_windows": "payment_windows",
    "stream_order_delivery_match": "order_delivery_matches",
    "stream_bonus_balance": "bonus_balances",
    "stream_courier_shifts": "courier_shifts",
}
# These queries are covered by dedicated tests.
QUERIES_WITHOUT_SQL = {
    "surrogate_key_assignment",
    "approx_distinct_customers",
    "approx_order_value_quantiles",
    *(
        name
        for name, query in QUERIES.items()
        if query.__module__ == "tiffin.models.queries"
    ),
}
QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
# Together, these queries read every stored table that can back a view.
WAREHOUSE_QUERIES = [
    "stg_orders",
    "courier_ledger",
    "dm_timestamps",
    "dm_orders",
    "warehouse_full_run",
    "courier_ledger_line_grain",
    "rejected_payments",
    "quarantine_summary",
    "foreign_key_audit",
    "order_payment_reconciliation",
    "payout_reconciliation",
    "uncredited_orders",
    "payment_price_audit",
    "courier_tier_moves",
    "delivery_trips",
    "top_products_per_restaurant",
    "sales_wide_export",
    "loyalty_rank_assignment",
]


def run_query_and_sql(spark, name, input_dir, sources):
    """Return the rows from running the query on ``input_dir`` and its SQL spec on ``sources``."""
    expected = run_sql(get_sql_spec(SQL_NAMES.get(name, name)), sources)
    return rows(QUERIES[name](spark, input_dir), *expected.columns), normalize_rows(
        expected.fetchall()
    )


@pytest.fixture(scope="module")
def messy_results(request, spark, tmp_path_factory):
    scenario = make_random_scenario(4)
    before_payday = at("2025-02-09 23:59:59.999999")
    scenario.user("newcomer", saved=before_payday)
    for rate, fetched_at in ((None, at("2025-02-02 23:59")), (4, before_payday)):
        scenario.delivery("o1", "rated late", rate=rate, fetched=fetched_at)
    input_dir = scenario.write(tmp_path_factory.mktemp("messy"))
    yield from run_in_background(
        request, lambda name: run_query_and_sql(spark, name, input_dir, input_dir)
    )


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    input_dir = Scenario().write(tmp_path_factory.mktemp("empty"))
    yield from run_in_background(
        request, lambda name: QUERIES[name](spark, input_dir).collect()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_sources(empty_results, name):
    one_row_per_load = {
        "staging_layer_run": 8,
        "detail_layer_run": 8,
        "cursor_backlog": 4,
    }
    assert len(empty_results[name].result()) == one_row_per_load.get(name, 0)
