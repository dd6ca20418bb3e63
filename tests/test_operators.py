"""Tests comparing the generic operators with brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql.types import StructType

from tests.support import at, create_df, normalize_rows, rows, settings
from tiffin.functions.times import OPEN_END_TS
from tiffin.operators import quality
from tiffin.operators.components import connected_components
from tiffin.operators.cursors import get_batch_upper_bound
from tiffin.operators.history import (
    as_of_join,
    merge_intervals,
    build_validity_intervals,
)
from tiffin.operators.itemsets import find_frequent_itemsets
from tiffin.operators.joins import lookup_join, semi_join
from tiffin.operators.keys import assign_ids, hashed_id, id_registry_spec
from tiffin.operators.merge import compare, conform_to_schema, latest_per_key
from tiffin.operators.ordered import lead, lag, running_max, running_sum, scan
from tiffin.operators.pushdown import KeyFilter
from tiffin.storage.scratch import Scratch
from tiffin.storage.table import TableSpec

START = at("2025-01-01")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span partitions, as they would on a cluster."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_latest_per_key_orders_by_version_then_content_with_nulls_lowest(spark):
    versions = [
        ("a", "z", 1),
        ("a", "b", 2),
        ("a", "B", 2),
        ("b", "z", None),
        ("b", None, 0),
        ("c", None, None),
    ]
    # An emoji sorts after full-width letters by code point, but before them in UTF-16.
    versions += [("d", "Ａ", 1), ("d", "\U0001f35c", 1)]
    latest_df = latest_per_key(
        create_df(spark, "key string, text string, version int", versions),
        ["key"],
        ["version"],
    )
    assert rows(latest_df) == [
        ("a", "b", 2),
        ("b", None, 0),
        ("c", None, None),
        ("d", "\U0001f35c", 1),
    ]


def test_defaults_apply_only_to_missing_columns(spark):
    schema = StructType.fromDDL("key bigint, tip int, fee int, note string")
    defaults = {"tip": "0", "fee": "7"}
    conformed_df = conform_to_schema(
        create_df(spark, "extra int, tip int, key int", [(9, None, 1)]),
        schema,
        defaults,
    )
    assert conformed_df.schema.simpleString() == schema.simpleString()
    assert rows(conformed_df) == [(1, None, 7, None)]


def test_compare_labels_each_change_type(spark):
    before_df = create_df(spark, "key int, value int", [(1, None), (2, None), (3, 3)])
    after_df = create_df(spark, "key int, value int", [(1, None), (2, 2), (4, None)])
    expected = [(1, "unchanged"), (2, "updated"), (3, "deleted"), (4, "inserted")]
    assert rows(compare(before_df, after_df, ["key"]), "key", "change") == expected


def test_joins_never_match_null_keys(spark):
    children_df = create_df(
        spark, "n int, key string", [(1, "a"), (2, "A"), (3, None), (4, "c"), (5, "b")]
    )
    parents_df = create_df(
        spark,
        "key string, name string",
        [("a", "first"), ("c", "last"), (None, "nobody")],
    )
    joined_rows = rows(lookup_join(children_df, parents_df, "key"), "n", "name")
    assert joined_rows == [(1, "first"), (2, None), (3, None), (4, "last"), (5, None)]
    assert rows(semi_join(children_df, parents_df.select("key"))) == [
        (1, "a"),
        (4, "c"),
    ]


@pytest.mark.parametrize(("size", "bound"), [(1, 1), (2, 5), (4, 5), (5, 7), (99, 7)])
def test_batch_upper_bound_counts_duplicate_cursor_values(spark, size, bound):
    assert (
        get_batch_upper_bound(
            create_df(spark, "id int", [(7,), (5,), (1,), (5,), (5,)]), "id", size
        )
        == bound
    )


def test_quality_rules_report_first_or_all_violations(spark):
    records_df = create_df(
        spark, "name string, rate int", [("", None), (None, 9), ("x", 0), ("y", 5)]
    )
    rules = [*quality.required("name"), quality.in_range("rate", 1, 5)]
    checked_df = quality.check(records_df, rules)
    assert rows(quality.filter_accepted(checked_df)) == [("", None), ("y", 5)]
    assert rows(quality.rejected(checked_df)) == [
        (None, 9, "missing_name"),
        ("x", 0, "rate_out_of_range"),
    ]
    assert rows(quality.find_violations(records_df, rules), "rate") == [
        (0,),
        (9,),
        (9,),
    ]
    with pytest.raises(quality.DataQualityError, match="bad records"):
        quality.fail_on_any(quality.rejected(checked_df), "bad records")


def test_ids_stay_unique_and_stable_when_hashes_collide(spark, warehouse):
    registry, assigned = (
        warehouse.table(
            id_registry_spec(
                TableSpec("layer", "things", "id bigint, key int", ("key",))
            )
        ),
        [],
    )
    for keys in (range(12), range(6, 24), range(24)):
        batch_df = create_df(spark, "key int", [(key,) for key in keys])
        assigned = normalize_rows(
            {
                *assigned,
                *rows(assign_ids(batch_df, ["key"], registry, Scratch(spark), bits=6)),
            }
        )
    assert [key for key, _ in assigned] == list(range(24))
    assert len({surrogate_id for _, surrogate_id in assigned}) == 24
    assert assigned != rows(batch_df.withColumn("id", hashed_id(["key"], bits=6)))
    assert (rows(registry.read(), "owner.key", "id"), registry.last_load) == (
        assigned,
        2,
    )


@pytest.mark.parametrize("most_listed", [100, 12, 2])
@pytest.mark.parametrize("columns", [["text"], ["time"], ["number", "text"]])
def test_key_filter_matches_semi_join_with_or_without_in_list(
    spark, columns, most_listed
):
    texts = [
        "",
        " a ",
        "A",
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "щи 🙂",
        "\x00\n",
        "') OR ('1' = '1",
        None,
    ]
    records = [
        (n - 2, text, START + timedelta(microseconds=n))
        for n, text in enumerate([*texts, "a", "A", "it"])
    ]
    schema = "number bigint, text string, time timestamp_ntz"
    key_rows = records[: len(texts)] * 2
    table_df = create_df(spark, schema, records)
    keys_df = create_df(spark, schema, key_rows).select(columns)
    key_filter = KeyFilter.of(keys_df, ["'here'"], most_listed)
    assert rows(key_filter.among(table_df)) == rows(semi_join(table_df, keys_df)) != []
    assert (key_filter.is_exact, key_filter.places) == (
        most_listed > 2 and len(columns) == 1,
        {"here"},
    )
    assert rows(KeyFilter.of(keys_df.limit(0)).among(table_df)) == []


@pytest.mark.parametrize("key", [["group"], []])
def test_scans_carry_state_across_partition_boundaries(spark, many_partitions, key):
    rng = random.Random(2)
    records = [
        (rng.choice("aaaaaabcd"), position, rng.randrange(-50, 50))
        for position in rng.sample(range(999), 300)
    ]
    scans = {
        "total": running_sum("v"),
        "peak": running_max("v"),
        "before": lag("v"),
        "after": lead("v"),
    }
    result_df = scan(
        create_df(spark, "group string, place int, v int", records),
        key,
        ["place"],
        **scans
    )

    expected = []
    for record in records:
        group_rows = sorted(
            (position, value)
            for group, position, value in records
            if not key or group == record[0]
        )
        index = group_rows.index(record[1:])
        values = [value for _, value in group_rows]
        prefix = values[: index + 1]
        padded = [None, *values, None]
        expected.append(
            (*record, sum(prefix), max(prefix), padded[index], padded[index + 2])
        )
    assert rows(result_df) == normalize_rows(expected)


def test_reverting_to_previous_value_starts_new_validity_interval(
    spark, many_partitions
):
    days = [START + timedelta(days=n) for n in range(6)]
    observations = [
        *(("a", day, price) for day, price in zip(days, [5, 5, 7, 5, 5, 5])),
        ("b", days[3], 5),
    ]
    prices_df = create_df(
        spark, "key string, at timestamp_ntz, price int", observations
    )
    assert rows(build_validity_intervals(prices_df, "key", "at", "price")) == [
        ("a", 1, 5, days[0], days[2]),
        ("a", 2, 7, days[2], days[3]),
        ("a", 3, 5, days[3], OPEN_END_TS),
        ("b", 1, 5, days[3], OPEN_END_TS),
    ]


def test_as_of_join_matches_latest_version_at_or_before_each_row(
    spark, many_partitions
):
    rng = random.Random(3)
    versions = [
        (key, ts, rng.choice([None, 1, 2, 3]))
        for key in "ab"
        for ts in rng.sample(range(5, 40), 8)
    ]
    records = [
        (n, rng.choice(["a", "a", "a", "b", "c", None]), rng.randrange(45))
        for n in range(200)
    ]
    joined_df = as_of_join(
        create_df(spark, "n int, key string, at int", records),
        create_df(spark, "key string, at int, price int", versions),
        ["key"],
        "at",
        ["n"],
    )

    def get_price_as_of(key, ts):
        return max(
            (version for version in versions if version[0] == key and version[1] <= ts),
            default=[None],
        )[-1]

    assert rows(joined_df) == [
        (n, key, ts, get_price_as_of(key, ts)) for n, key, ts in records
    ]


def test_intervals_merge_when_within_max_gap(spark):
    rng = random.Random(4)
    max_gap = timedelta(hours=2)
    starts = sorted(
        (rng.choice("ab"), START + timedelta(minutes=30 * rng.randrange(300)))
        for _ in range(120)
    )
    intervals = [
        (key, start, start + timedelta(hours=rng.choice([0, 0, 0, 1, 5])), 1)
        for key, start in starts
    ]

    expected = []
    for key, start, end, weight in intervals:
        if expected and expected[-1][0] == key and start - expected[-1][2] <= max_gap:
            _, start, last_end, last_weight = expected.pop()
            end = max(end, last_end)
            weight = weight + last_weight
        expected.append((key, start, end, weight))
    schema = "key string, start timestamp_ntz, end timestamp_ntz, weight bigint"
    assert (
        rows(merge_intervals(create_df(spark, schema, intervals), "key", max_gap))
        == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain_edges = list(itertools.pairwise(rng.sample(range(200), 200)))
    star_edges = [(299, node) for node in range(200, 299)]
    random_edges = [
        (rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges, (500, 500)]

    component_by_node = {}
    for src, dst in edges:
        if src != dst:
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    components_df = connected_components(
        create_df(spark, "node int, neighbour int", edges)
    )
    assert rows(components_df) == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng, dishes = random.Random(6), "abcdefghijkl"
    baskets = [
        (
            rng.choice("xxy"),
            rng.sample(dishes[: rng.choice([5, 12])], rng.randint(1, 5)),
        )
        for _ in range(150)
    ]
    baskets += [("x", list(dishes)), ("z", list(dishes))]

    basket_counts = Counter(market for market, _ in baskets)
    support_counts = defaultdict(int)
    for market, items in baskets:
        for size in (2, 3, 4):
            for itemset in itertools.combinations(sorted(items), size):
                support_counts[market, itemset] += 1
    expected = [
        (market, list(items), count, basket_counts[market])
        for (market, items), count in support_counts.items()
        if count >= max(4, basket_counts[market] * Fraction(1, 20))
    ]
    purchases = [
        (market, basket, dish)
        for basket, (market, items) in enumerate(baskets)
        for dish in items
    ]
    itemsets_df = find_frequent_itemsets(
        create_df(spark, "market string, basket int, item string", purchases),
        4,
        4,
        Fraction(1, 20),
    )
    assert rows(itemsets_df) == normalize_rows(expected)
    assert {len(items) for _, items, _, _ in expected} == {2, 3, 4}
