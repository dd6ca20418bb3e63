"""Tests for models and estimates, using exact results where available and holdout data otherwise."""

import itertools
import json
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.scenario import make_random_scenario
from tests.support import at, create_df, rows, run_sql
from tiffin.models import (
    anomalies,
    demand,
    outcomes,
    ratings,
    recommendations,
    segments,
)
from tiffin.models.holdout import TRAINING_END, read_metrics, train_test_split
from tiffin.plans import replays, tables
from tiffin.plans.views import StoredViews, open_views
from tiffin.reports import queries as reports
from tiffin.sql_specs import get_sql_spec
from tiffin.storage.scratch import materialize

TRIPS_SCHEMA = """order_key string, restaurant_id string, courier_id string, order_ts timestamp_ntz, wait_seconds bigint,
    item_count int, rate int"""
TOTALS_SCHEMA = "user_id string, order_ts timestamp_ntz, total_sum decimal(28,5)"
BEFORE = TRAINING_END - timedelta(days=1)
AFTER = TRAINING_END


@pytest.fixture(scope="module")
def views(loaded):
    return StoredViews(loaded)


@pytest.fixture(scope="module")
def trips(spark, loaded):
    return materialize(reports.delivery_trips(spark, loaded.location.path))


def exact_roc_auc(scored_df, label_col, probability_col):
    labeled_pdf = scored_df.dropna().toPandas()
    positives, negatives = (
        labeled_pdf[probability_col][labeled_pdf[label_col] == label].to_numpy()
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_wait_model_beats_median_baseline_and_is_persisted(warehouse, trips):
    train_df, test_df = train_test_split(trips, TRAINING_END)
    scored_pdf = outcomes.score_waits(warehouse, trips).toPandas()
    mae = (scored_pdf.wait_seconds - scored_pdf.predicted_seconds).abs().mean()
    assert len(scored_pdf) == test_df.count()
    assert (
        mae
        <= 0.92
        * (scored_pdf.wait_seconds - train_df.toPandas().wait_seconds.median())
        .abs()
        .mean()
    )
    assert read_metrics(warehouse, outcomes.WAIT_MODEL)[
        "mean_absolute_error"
    ] == pytest.approx(mae)

    unlabeled_df = test_df.drop("delivery_ts", "wait_seconds", "rate", "tip_sum")
    rescored_pdf = (
        outcomes.load_published_model(warehouse, outcomes.WAIT_MODEL)
        .predict(unlabeled_df)
        .toPandas()
    )
    assert sorted(rescored_pdf.prediction) == pytest.approx(
        sorted(scored_pdf.predicted_seconds)
    )


def test_rating_model_meets_auc_threshold_without_label_leakage(warehouse, trips):
    scored_df = outcomes.score_ratings(warehouse, trips)
    auc = exact_roc_auc(scored_df, "is_low", "low_probability")
    assert auc >= 0.68
    assert read_metrics(warehouse, outcomes.RATING_MODEL)[
        "area_under_roc"
    ] == pytest.approx(auc, abs=1e-3)

    train_df, test_df = train_test_split(trips, TRAINING_END)
    unlabeled_scores_df = outcomes.score_ratings(
        warehouse, train_df.unionByName(test_df.drop("rate", "tip_sum"), True)
    )
    assert np.allclose(
        rows(unlabeled_scores_df, "low_probability"),
        rows(scored_df, "low_probability"),
        atol=1e-4,
    )


def test_cancellation_model_meets_auc_threshold_and_scores_open_orders(
    spark, warehouse, data_dir
):
    scored_df = outcomes.score_cancellations(
        warehouse, open_views(spark, str(data_dir / "sf0.1")).parsed_orders
    )
    assert exact_roc_auc(scored_df, "cancelled", "cancel_probability") >= 0.62
    range_checks = set(
        rows(scored_df, "cancelled", "cancel_probability BETWEEN 0 AND 1")
    )
    assert range_checks == {(None, True), (False, True), (True, True)}


@pytest.mark.parametrize("past_rate", [5, 1])
def test_models_trained_on_one_trip_score_unseen_keys(spark, warehouse, past_rate):
    trips_df = create_df(
        spark,
        TRIPS_SCHEMA,
        [
            ("o1", "r1", "c1", BEFORE, 600, 2, past_rate),
            ("o2", "r2", "c2", AFTER, 0, None, None),
        ],
    )
    assert rows(outcomes.score_waits(warehouse, trips_df)) == [("o2", 0, 600)]
    scored_df = outcomes.score_ratings(warehouse, trips_df)
    assert rows(scored_df, "order_key", "low_probability BETWEEN 0 AND 1") == [
        ("o2", True)
    ]


def test_rating_scores_are_empty_without_training_labels(spark, warehouse):
    trips_df = create_df(
        spark,
        TRIPS_SCHEMA,
        [
            ("o1", "r1", "c1", BEFORE, 600, 2, None),
            ("o2", "r1", "c1", AFTER, 600, 2, 5),
        ],
    )
    assert rows(outcomes.score_ratings(warehouse, trips_df)) == []


def test_adjusted_ratings_equal_the_ridge_solution(trips):
    rated_pdf = trips.where("rate IS NOT NULL").toPandas()
    courier_dummies = pd.get_dummies(rated_pdf.courier_id, dtype=float)
    design = np.hstack(
        [courier_dummies, pd.get_dummies(rated_pdf.restaurant_id, dtype=float)]
    )
    mean = rated_pdf.rate.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (rated_pdf.rate - mean),
    )
    fitted = dict(rows(ratings.adjusted_ratings(trips), "courier_id", "adjusted_rate"))
    assert fitted == pytest.approx(
        dict(zip(courier_dummies.columns, mean + effects)), abs=1e-7
    )


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(warehouse, views):
    orders_df = views.closed_orders
    counts = Counter(rows(orders_df, "restaurant_id", "to_date(order_ts)"))
    forecast = rows(demand.forecast_demand(warehouse, orders_df))
    model_sse = naive_sse = 0
    for restaurant, day, actual, predicted in forecast:
        same_weekday = date(2025, 2, 22) + timedelta(days=(day.day - 1) % 7)
        assert actual == counts[restaurant, day]
        model_sse = model_sse + (actual - predicted) ** 2
        naive_sse = naive_sse + (actual - counts[restaurant, same_weekday]) ** 2
    assert model_sse <= 0.85 * naive_sse

    train_only_forecast = rows(
        demand.forecast_demand(warehouse, train_test_split(orders_df, TRAINING_END)[0])
    )
    assert [row[-1] for row in train_only_forecast] == pytest.approx(
        [row[-1] for row in forecast]
    )


def test_restaurant_with_only_an_outlier_order_date_gets_zero_forecast(
    spark, warehouse
):
    orders_df = create_df(
        spark,
        "restaurant_id string, order_ts timestamp_ntz",
        [("r1", at("1970-01-01")), ("r2", AFTER)],
    )
    assert rows(demand.forecast_demand(warehouse, orders_df)) == [
        ("r1", date(2025, 3, day), 0, 0) for day in range(1, 29)
    ]


def test_forecast_weights_orders_by_age_and_ignores_outlier_dates(spark, warehouse):
    def run_forecast(*days_ago):
        order_rows = [("r1", TRAINING_END - timedelta(days=days)) for days in days_ago]
        orders_df = create_df(
            spark, "restaurant_id string, order_ts timestamp_ntz", order_rows
        )
        forecast_df = demand.forecast_demand(warehouse, orders_df)
        return [predicted for *_, predicted in rows(forecast_df)]

    baseline = run_forecast(*range(1, 200))
    assert baseline == pytest.approx([1] * 28, abs=0.02)
    assert np.greater(run_forecast(*range(1, 200), *[150] * 200), baseline).all()
    assert run_forecast(*range(1, 11), 20_000) == run_forecast(*range(1, 11))
    assert min(run_forecast(150)) > 0


def test_recommendations_exclude_past_purchases_and_beat_best_sellers(warehouse, views):
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    recommended = defaultdict(list)
    for user, product, order_ts in rows(
        views.closed_sales, "user_id", "product_id", "order_ts"
    ):
        (train_purchases if order_ts < TRAINING_END else test_purchases)[user].add(
            product
        )
    for user, _, product, score in sorted(
        recommendations.recommend(warehouse, views.closed_sales).collect()
    ):
        recommended[user].append((-score, product))
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    hits = baseline_hits = 0
    for user, purchased in train_purchases.items():
        products = {product for _, product in recommended[user]}
        assert recommended[user] == sorted(recommended[user])
        assert len(products & set(buyer_counts) - purchased) == 5
        hits += bool(products & test_purchases[user])
        baseline_hits += bool(
            test_purchases[user].intersection(
                [item for item in best_sellers if item not in purchased][:5]
            )
        )
    assert hits > baseline_hits
    assert read_metrics(warehouse, "recommendations") == {
        "hits": hits,
        "hits_of_best_sellers": baseline_hits,
    }


def test_fewer_products_are_recommended_only_when_candidates_are_exhausted(
    spark, warehouse
):
    purchases = [("all", "r1", "o1", BEFORE, f"p{n}") for n in range(3)] + [
        ("one", "r2", "o2", BEFORE, "p1")
    ]
    schema = "user_id string, restaurant_id string, order_key string, order_ts timestamp_ntz, product_id string"
    recommended_df = recommendations.recommend(
        warehouse, create_df(spark, schema, purchases)
    )
    assert rows(recommended_df, "user_id", "place", "product_id") == [
        ("one", 1, "p0"),
        ("one", 2, "p2"),
    ]


def test_candidate_products_are_deduplicated(spark):
    purchases = [("both", "at r1", "o1", "p0"), ("both", "at r1", "o1", "p1")]
    purchases += [("one", "at r1", f"o{n}", "p1") for n in (2, 3, 4)]
    train_df = create_df(
        spark,
        "user_id string, shelf string, order_key string, product_id string",
        purchases,
    )
    assert rows(recommendations._generate_candidates(train_df, 5)) == [
        ("one", "p0", 0.375, 0.125)
    ]


def test_segments_are_compact_converged_and_numbered_by_spend(warehouse, views):
    users_pdf = segments.segment_customers(warehouse, views.order_totals).toPandas()
    features = users_pdf[list(segments.RFM_FEATURES)].astype(float)
    log_features = np.log1p(features.clip(lower=0))
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    distances = (
        (
            scaled.to_numpy()[:, None]
            - scaled.groupby(users_pdf.segment).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)

    assert list(
        features.spend.groupby(users_pdf.segment).mean().sort_values().index
    ) == [1, 2, 3, 4, 5]
    assert (distances.argmin(axis=1) + 1 == users_pdf.segment).mean() >= 0.95
    assert (
        distances[users_pdf.index, users_pdf.segment - 1].sum()
        <= 0.4 * (scaled**2).to_numpy().sum()
    )
    assert (
        len(
            json.loads(
                (warehouse.published(segments.SEGMENT_MODEL) / "model.json").read_text()
            )["centres"]
        )
        == 5
    )


@pytest.mark.parametrize(
    ("spends", "expected"), [([7], [1]), ([-5, 0, 90, 90], [1, 1, 2, 2])]
)
def test_identical_customers_share_a_segment_even_if_segment_count_drops(
    spark, warehouse, spends, expected
):
    totals_df = create_df(
        spark,
        TOTALS_SCHEMA,
        [(f"u{n}", BEFORE, Decimal(spend)) for n, spend in enumerate(spends)],
    )
    assert [
        row[-1] for row in rows(segments.segment_customers(warehouse, totals_df))
    ] == expected


def test_payout_anomalies_are_scored_against_peers_and_payee_history(spark):
    rng = random.Random(8)
    settlements = []
    ledger = []
    for payee, month in itertools.product(range(12), range(1, 13)):
        # The first payee of each type always has 4x the order volume, which is not an anomaly.
        order_count = rng.randint(20, 30) * (4 if payee == 0 else 1)
        revenue = Decimal(order_count * rng.randint(900, 1100))
        share = Decimal(order_count * rng.randint(90, 110))
        bonus_or_tip = share * (3 if (payee, month) == (7, 5) else 1)
        settlements.append(
            (
                f"r{payee}",
                "",
                date(2025, month, 1),
                order_count,
                revenue,
                bonus_or_tip,
                share,
                share,
                revenue,
            )
        )
        ledger.append(
            (
                0,
                f"c{payee}",
                "",
                2025,
                month,
                order_count,
                revenue,
                None,
                share,
                share,
                bonus_or_tip,
                share,
                None,
                None,
            )
        )
    scores_df = anomalies.score_payouts(
        create_df(spark, tables.SETTLEMENT_REPORT.columns, settlements),
        create_df(spark, tables.COURIER_LEDGER.columns, ledger),
    )
    top_anomalies = rows(
        scores_df.where("place = 1"), "payee_id", "period_start", "main_signal"
    )
    assert top_anomalies == [
        ("c7", date(2025, 5, 1), "tips_per_order"),
        ("r7", date(2025, 5, 1), "bonuses_paid_share"),
    ]
    assert rows(scores_df.where("payee_type = 'courier'"), "place") == [
        (rank + 1,) for rank in range(len(ledger))
    ]


def test_customer_sketches_are_close_to_the_exact_counts(spark, loaded, data_dir):
    exact = run_sql(
        get_sql_spec("exact_distinct_customers"), data_dir / "sf0.01"
    ).fetchall()
    estimates = rows(
        reports.approx_distinct_customers(spark, loaded.location.path).drop("level")
    )
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.03, abs=1
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, loaded, views
):
    values_by_month = defaultdict(list)
    for month, value in rows(
        views.order_totals, "trunc(order_ts, 'month')", "total_sum"
    ):
        values_by_month[month].append(value)
    quantiles = rows(reports.approx_order_value_quantiles(spark, loaded.location.path))
    assert len(quantiles) == 6 * len(values_by_month)
    for month, percent, order_count, value in quantiles:
        ranks = [
            rank
            for rank, observed in enumerate(values_by_month[month], 1)
            if observed == value
        ]
        assert order_count == len(values_by_month[month])
        assert any(
            abs(rank - order_count * percent / 100) <= 0.001 * order_count + 1
            for rank in ranks
        )


def test_order_surrogate_keys_are_stable_across_loads(spark, tmp_path):
    scenario = make_random_scenario(5)
    first_load_keys = {
        key
        for key, update_ts, _ in scenario.tables["order_docs"]
        if update_ts < replays.PAYDAY
    }
    assignments = rows(
        replays.surrogate_key_assignment(spark, scenario.write(tmp_path))
    )
    assert [row[0] for row in assignments] == sorted(
        {row[0] for row in scenario.tables["order_docs"]}
    )
    assert len({row[2] for row in assignments if row[2] >= 0}) == len(assignments)
    for key, first_load, surrogate_id, initial_id in assignments:
        assert (first_load, initial_id) == (
            (1, surrogate_id) if key in first_load_keys else (2, None)
        )
