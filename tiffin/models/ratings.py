"""Adjust courier ratings for restaurant effects, as a fairness check on rating-based pay.

A rating is modelled as the global mean plus a courier effect plus a restaurant effect, fitted by
ridge regression. With the restaurant effects eliminated, the courier effects ``x`` solve

    (C - N R^-1 N') x = b

where ``N`` counts trips per courier and restaurant, and the diagonal matrices ``C`` and ``R`` hold the
courier and restaurant trip counts plus the L2 penalty. The solver is the Chronopoulos and Gear (1989)
variant of conjugate gradients, which needs one pass per iteration. Vectors stay distributed as
DataFrames; each pass collects only three scalars to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup_join
from tiffin.storage.scratch import Scratch, materialize


def adjusted_ratings(
    trips: DataFrame, penalty: float = 10, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each courier's ``adjusted_rate``, guaranteed to be within ``tolerance`` of the exact solution."""
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("penalty and tolerance must be positive")
    ratings_by_pair = trips.filter("rate IS NOT NULL").groupBy(
        "courier_id", "restaurant_id"
    )
    pairs, global_stats = Scratch(trips.sparkSession).keep_and_measure(
        ratings_by_pair.agg(F.expr("count(*) AS trips"), F.expr("sum(rate) AS stars")),
        F.expr("coalesce(sum(stars) / sum(trips), 0) AS mean"),
    )
    deviation_sum = F.sum("stars") - F.sum("trips") * global_stats["mean"]
    diagonal = F.sum("trips") + float(penalty)
    restaurants = pairs.groupBy("restaurant_id").agg(
        deviation_sum.alias("their_excess"), diagonal.alias("their_diagonal")
    )
    pairs = materialize(
        lookup_join(pairs, restaurants, "restaurant_id").selectExpr(
            "*", "trips / their_diagonal AS share"
        )
    )
    couriers = pairs.groupBy("courier_id").agg(
        F.expr("sum(trips) AS rated_trips"),
        F.expr("sum(stars) / sum(trips) AS raw_rate"),
        diagonal.alias("diagonal"),
        (deviation_sum - F.expr("sum(share * their_excess)")).alias("residual"),
    )
    # The matrix is diagonally dominant by at least the penalty, so max error <= max residual / penalty.
    solution = _solve_effects(couriers, pairs, largest_residual=tolerance * penalty)
    adjusted_rate = (F.col("effect") + global_stats["mean"]).alias("adjusted_rate")
    return solution.select("courier_id", "rated_trips", "raw_rate", adjusted_rate)


def _solve_effects(
    couriers: DataFrame, pairs: DataFrame, largest_residual: float
) -> DataFrame:
    """Solve for each courier's ``effect`` using preconditioned conjugate gradients.

    The ``direction`` column holds the search direction and ``pull`` holds its matrix-vector product.
    """
    state = couriers.selectExpr("*", "0D AS effect", "0D AS direction", "0D AS pull")
    scratch = Scratch(couriers.sparkSession)
    prev_rho = float("inf")
    prev_alpha = 1.0
    while True:
        with scratch:
            scratch = Scratch(couriers.sparkSession)
            state, stats = scratch.keep_and_measure(
                _with_matvec_product(
                    state.withColumn("guess", F.expr("residual / diagonal")), pairs
                ),
                F.expr("coalesce(max(abs(residual)), 0) AS largest"),
                F.expr("sum(residual * guess) AS energy"),
                F.expr("sum(response * guess) AS curvature"),
            )
        if stats["largest"] <= largest_residual:
            return state
        beta = stats["energy"] / prev_rho
        alpha = stats["energy"] / (
            stats["curvature"] - beta * stats["energy"] / prev_alpha
        )
        direction = f"(guess + {beta!r}D * direction)"
        direction_matvec = f"(response + {beta!r}D * pull)"
        state = state.withColumns(
            {
                "direction": F.expr(direction),
                "pull": F.expr(direction_matvec),
                "effect": F.expr(f"effect + {alpha!r}D * {direction}"),
                "residual": F.expr(f"residual - {alpha!r}D * {direction_matvec}"),
            }
        )
        prev_rho, prev_alpha = stats["energy"], alpha


def _with_matvec_product(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """Set ``response`` to the system matrix times ``guess``, aggregating by restaurant and then by courier."""
    with_courier_values = lookup_join(
        pairs, state.select("courier_id", "guess"), "courier_id"
    )
    restaurant_sums = with_courier_values.groupBy("restaurant_id").agg(
        F.expr("sum(share * guess) AS absorbed")
    )
    with_restaurant_sums = lookup_join(pairs, restaurant_sums, "restaurant_id")
    courier_sums = with_restaurant_sums.groupBy("courier_id").agg(
        F.expr("sum(trips * absorbed) AS echo")
    )
    return (
        state.join(courier_sums, "courier_id")
        .withColumn("response", F.expr("diagonal * guess - echo"))
        .drop("echo")
    )
