"""Predict order outcomes: delivery wait time, low ratings and cancellations.

Each ``score_`` function trains on orders before ``training_end``, publishes the model to the
warehouse, scores the held-out orders and publishes the evaluation metrics. If there is no labelled
training data, it returns an empty DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.models.holdout import (
    TRAINING_END,
    area_under_roc,
    publish_metrics,
    train_test_split,
)
from tiffin.models.track_record import Formula, TargetEncodingModel
from tiffin.storage.scratch import materialize
from tiffin.storage.warehouse import Warehouse

Quantiles = tuple[float, float]

WAIT_MODEL = "delivery_time"
RATING_MODEL = "low_rating"
CANCELLATION_MODEL = "order_cancellation"
IS_LOW_RATING = "rate <= 3"
# Wait times outside these quantiles of the training data are mostly late delivery confirmations.
WAIT_CLIP_QUANTILES = (0.02, 0.98)

_HOUR = "hour(order_ts)"
_ORDER_SIZE = "log1p(coalesce(item_count, 0))"


def load_published_model(warehouse: Warehouse, model_name: str) -> TargetEncodingModel:
    """Load the latest published version of an outcome model."""
    return TargetEncodingModel.load(warehouse.published(model_name))


def score_waits(
    warehouse: Warehouse,
    trips: DataFrame,
    training_end: datetime = TRAINING_END,
    clip_quantiles: Quantiles = WAIT_CLIP_QUANTILES,
) -> DataFrame:
    """Predict the wait time of each held-out trip.

    The target is log-transformed to approximate the median and limit the influence of outliers.
    Training targets and predictions are clipped to ``clip_quantiles``; ``(0, 1)`` keeps the full training range.
    """
    train_df, test_df = train_test_split(materialize(trips), training_end)
    min_wait, median, max_wait = _compute_wait_quantiles(train_df, clip_quantiles)
    formula = Formula(
        target=f"log1p(least(greatest(wait_seconds, {min_wait}), {max_wait}))",
        factors=["restaurant_id", "courier_id", _HOUR],
        numeric=[_ORDER_SIZE],
        prediction=f"least(greatest(expm1(expected), {min_wait}), {max_wait})",
    )
    predictions = _fit_and_predict(warehouse, WAIT_MODEL, formula, train_df, test_df)
    scored = materialize(
        predictions.selectExpr(
            "order_key", "wait_seconds", "prediction AS predicted_seconds"
        )
    )
    errors = scored.selectExpr(
        "avg(abs(wait_seconds - predicted_seconds)) AS mean_absolute_error",
        f"avg(abs(wait_seconds - {median})) AS error_of_training_median",
    )
    publish_metrics(warehouse, WAIT_MODEL, errors.first().asDict())
    return scored


def score_ratings(
    warehouse: Warehouse,
    trips: DataFrame,
    training_end: datetime = TRAINING_END,
    clip_quantiles: Quantiles = WAIT_CLIP_QUANTILES,
) -> DataFrame:
    """Predict the probability of a low rating for each held-out trip, including unrated trips.

    Wait time features are clipped to ``clip_quantiles``.
    """
    train_df, test_df = train_test_split(materialize(trips), training_end)
    min_wait, median, max_wait = _compute_wait_quantiles(train_df, clip_quantiles)
    formula = Formula(
        target=IS_LOW_RATING,
        factors=["restaurant_id", "courier_id"],
        # Customers barely notice waits below the median, so time above it gets a separate hinge feature.
        numeric=[
            _ORDER_SIZE,
            *(
                f"least(greatest(wait_seconds, {lower}), {max_wait})"
                for lower in (min_wait, median)
            ),
        ],
        logistic=True,
    )
    predictions = _fit_and_predict(warehouse, RATING_MODEL, formula, train_df, test_df)
    scored = materialize(
        predictions.selectExpr(
            "order_key", f"{IS_LOW_RATING} AS is_low", "prediction AS low_probability"
        )
    )
    publish_metrics(
        warehouse,
        RATING_MODEL,
        {"area_under_roc": area_under_roc(scored, "is_low", "low_probability")},
    )
    return scored


def score_cancellations(
    warehouse: Warehouse, headers: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the cancellation probability of each held-out order, including open orders."""
    orders = headers.filter(
        "order_status IN ('CLOSED', 'CANCELLED', 'OPEN')"
    ).selectExpr(
        "order_key",
        "order_ts",
        "restaurant_id",
        "user_id",
        "item_count",
        "nullif(order_status, 'OPEN') = 'CANCELLED' AS cancelled",
    )
    formula = Formula(
        target="cancelled",
        factors=["restaurant_id", "user_id", _HOUR],
        # Individual night hours have too few orders to learn from, so add a single night-time indicator.
        numeric=[_ORDER_SIZE, f"double({_HOUR} NOT BETWEEN 7 AND 21)"],
        logistic=True,
    )
    predictions = _fit_and_predict(
        warehouse,
        CANCELLATION_MODEL,
        formula,
        *train_test_split(materialize(orders), training_end),
    )
    scored = materialize(
        predictions.selectExpr(
            "order_key", "cancelled", "prediction AS cancel_probability"
        )
    )
    metrics = {
        "area_under_roc": area_under_roc(scored, "cancelled", "cancel_probability")
    }
    publish_metrics(warehouse, CANCELLATION_MODEL, metrics)
    return scored


def _compute_wait_quantiles(trips: DataFrame, clip_quantiles: Quantiles) -> list[int]:
    """Return the lower, median and upper wait time quantiles in seconds, or zeros if there are no trips."""
    lower, upper = clip_quantiles
    return trips.agg(F.percentile_approx("wait_seconds", [lower, 0.5, upper])).first()[
        0
    ] or [0, 0, 0]


def _fit_and_predict(
    warehouse: Warehouse,
    model_name: str,
    formula: Formula,
    train_df: DataFrame,
    test_df: DataFrame,
) -> DataFrame:
    if train_df.filter(f"({formula.target}) IS NOT NULL").isEmpty():
        return test_df.withColumn("prediction", F.lit(0.0)).limit(0)
    with warehouse.publishing(model_name) as version_dir:
        model = TargetEncodingModel.fit(version_dir, formula, train_df)
    return model.predict(test_df)
