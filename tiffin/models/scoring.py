"""Batch scoring of orders with a published outcome model, independent of the training session."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tiffin.models import outcomes
from tiffin.models.holdout import train_test_split
from tiffin.plans.queries import order_headers
from tiffin.reports.queries import delivery_trips
from tiffin.storage.warehouse import Warehouse

MODEL_INPUTS = {
    outcomes.WAIT_MODEL: delivery_trips,
    outcomes.RATING_MODEL: delivery_trips,
    outcomes.CANCELLATION_MODEL: order_headers,
}


def predict(
    warehouse: Warehouse, model_name: str, folder: str, since: datetime = datetime.min
) -> DataFrame:
    """Score the orders in ``folder`` placed at or after ``since``, using the latest model in ``warehouse``."""
    _, orders = train_test_split(
        MODEL_INPUTS[model_name](warehouse.spark, folder), since
    )
    return (
        outcomes.load_published_model(warehouse, model_name)
        .predict(orders)
        .select("order_key", "order_ts", "prediction")
    )
