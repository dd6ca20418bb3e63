"""Time-based holdout evaluation: train/test splits and model metrics."""

from __future__ import annotations

import json
import logging
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.times import time_literal
from tiffin.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default training cutoff: models train on orders placed before this time.
TRAINING_END = datetime(2025, 3, 1)

Metrics = dict[str, float | None]


def train_test_split(
    df: DataFrame, training_end: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split on ``order_ts`` into training rows before ``training_end`` and test rows at or after it."""
    is_training = F.col("order_ts") < time_literal(training_end)
    return df.filter(is_training), df.filter(~is_training)


def area_under_roc(
    scored: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Compute the area under the ROC curve, or return ``None`` if either class is missing.

    Probabilities are rounded to four decimal places, so the global window covers at most 10,001 rows.
    """
    bins = scored.groupBy(F.round(probability_col, 4).alias("level")).agg(
        F.expr(f"double(count_if({label_col})) AS hits"),
        F.expr(f"double(count_if(NOT {label_col})) AS misses"),
    )
    ranked = bins.withColumn(
        "misses_so_far", F.sum("misses").over(Window.orderBy("level"))
    )
    return ranked.selectExpr(
        "try_divide(sum(hits * (misses_so_far - misses / 2)), sum(hits) * sum(misses))"
    ).first()[0]


def publish_metrics(warehouse: Warehouse, model_name: str, metrics: Metrics) -> None:
    """Log a model's holdout metrics and publish them to the warehouse."""
    log.info("%s on held-out data: %s", model_name, metrics)
    with warehouse.publishing(f"{model_name}_quality") as version_dir:
        (version_dir / "quality.json").create_text(json.dumps(metrics, indent=1))


def read_metrics(warehouse: Warehouse, model_name: str) -> Metrics:
    return json.loads(
        (warehouse.published(f"{model_name}_quality") / "quality.json").read_text()
    )
