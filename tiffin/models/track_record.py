"""Linear models over target-encoded categorical features such as restaurant and courier IDs.

A feature may have millions of categories, too many for one-hot encoding. Instead, each category is
encoded as its mean deviation from the global target mean, smoothed towards zero for rare categories.
A regression then fits one weight per categorical or numeric feature. Scoring needs only joins and
arithmetic, and unseen categories are treated as average.
"""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup_join
from tiffin.storage.files import Location, create_parquet_writer
from tiffin.storage.scratch import Scratch

log = logging.getLogger(__name__)

# Smoothing strength: each category gets this many pseudo-observations at the global mean.
PRIOR_ROWS = 20
_ENCODING_SCHEMA = "factor int, level string, seen bigint, excess double"


@dataclass(frozen=True)
class Formula:
    """A model's target and features, as SQL expressions over its input rows.

    ``factors`` are categorical features and may be null; ``numeric`` features must not be. If ``logistic``
    is set, the target is 0 or 1. ``prediction`` maps the ``expected`` target to the model's output.
    """

    target: str
    factors: list[str]
    numeric: list[str]
    logistic: bool = False
    prediction: str = "expected"


@dataclass(frozen=True)
class TargetEncodingModel:
    """A fitted model with all its artifacts in ``folder``. ``weights`` lists factors first, then numeric features."""

    folder: Location
    formula: Formula
    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls, folder: Location, formula: Formula, train_df: DataFrame
    ) -> TargetEncodingModel:
        """Fit on rows with a non-null target and save the model. Requires at least one such row."""
        train_df = train_df.selectExpr(
            "*", f"double({formula.target}) AS target"
        ).filter("target IS NOT NULL")
        global_mean = train_df.agg(F.avg("target")).first()[0]
        train_df = train_df.withColumn("excess", F.col("target") - global_mean)
        levels_sql = ", ".join(f"string({factor})" for factor in formula.factors)
        encoding_stats = (
            train_df.selectExpr(
                f"posexplode(array({levels_sql})) AS (factor, level)", "excess"
            )
            .groupBy("factor", "level")
            .agg(F.expr("count(*) AS seen"), F.expr("sum(excess) AS excess"))
        )
        create_parquet_writer(encoding_stats).partitionBy("factor").save(
            (folder / "records").path
        )

        # Use leave-one-out encoding during training to prevent target leakage.
        encodings = [
            _target_encoding_sql(f"excess_{i} - excess", f"seen_{i} - 1")
            for i in range(len(formula.factors))
        ]
        features = F.array(*map(F.expr, [*encodings, *formula.numeric])).alias(
            "features"
        )
        estimator = (
            LogisticRegression(maxIter=30, tol=1e-4)
            if formula.logistic
            else LinearRegression(solver="normal")
        )
        with Scratch(folder.spark) as scratch:
            features_df = scratch.keep(
                _with_target_encodings(train_df, folder, formula).select(
                    features, "target"
                )
            )
            features_df = features_df.withColumn(
                "features", array_to_vector("features")
            )
            model = estimator.setLabelCol("target").setRegParam(1e-3).fit(features_df)
            if (
                formula.logistic
                and model.summary.totalIterations >= estimator.getMaxIter()
            ):
                log.warning(
                    "the fit of %s stopped at %d iterations",
                    formula.target,
                    estimator.getMaxIter(),
                )

        params = {
            "weights": model.coefficients.toArray().tolist(),
            "intercept": model.intercept,
        }
        (folder / "model.json").create_text(
            json.dumps({"formula": asdict(formula), **params}, indent=1)
        )
        return cls(folder, formula, **params)

    @classmethod
    def load(cls, folder: Location) -> TargetEncodingModel:
        model_data = json.loads((folder / "model.json").read_text())
        return cls(
            folder,
            Formula(**model_data["formula"]),
            model_data["weights"],
            model_data["intercept"],
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. The input needs the training feature columns, but not the target."""
        encodings = [
            _target_encoding_sql(f"excess_{i}", f"seen_{i}")
            for i in range(len(self.formula.factors))
        ]
        terms = zip([*encodings, *self.formula.numeric], self.weights, strict=True)
        score = sum(
            (F.expr(feature) * weight for feature, weight in terms),
            F.lit(self.intercept),
        )
        return (
            _with_target_encodings(df, self.folder, self.formula)
            .withColumn(
                "expected", 1 / (1 + F.exp(-score)) if self.formula.logistic else score
            )
            .selectExpr(*df.columns, f"{self.formula.prediction} AS prediction")
        )


def _target_encoding_sql(deviation_sum_sql: str, count_sql: str) -> str:
    return f"coalesce(({deviation_sum_sql}) / ({count_sql} + {PRIOR_ROWS}), 0)"


def _with_target_encodings(
    df: DataFrame, folder: Location, formula: Formula
) -> DataFrame:
    encoding_stats = folder.spark.read.schema(_ENCODING_SCHEMA).parquet(
        (folder / "records").path
    )
    for i, factor in enumerate(formula.factors):
        factor_stats = encoding_stats.filter(f"factor = {i}").selectExpr(
            "level", f"seen AS seen_{i}", f"excess AS excess_{i}"
        )
        df = lookup_join(
            df.selectExpr("*", f"string({factor}) AS level"), factor_stats, "level"
        ).drop("level")
    return df
