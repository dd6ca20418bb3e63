"""Rank anomalous payouts for review before payment.

Each payout is described by a few signals, such as revenue per order. A signal's baseline is estimated
from medians, which are robust to outliers: it starts at the median for the payee type and shifts
towards the payee's own median as their history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators.ordered import running_sum, scan
from tiffin.storage.scratch import materialize

# Signals are daily for restaurants and monthly for couriers. Shares are percentages.
RESTAURANT_SIGNALS = {
    "orders": "orders_count",
    "revenue_per_order": "orders_total_sum / orders_count",
    "bonuses_paid_share": "100 * orders_bonus_payment_sum / greatest(abs(orders_total_sum), 1)",
    "bonuses_granted_share": "100 * orders_bonus_granted_sum / greatest(abs(orders_total_sum), 1)",
}
COURIER_SIGNALS = {
    "orders": "orders_count",
    "revenue_per_order": "orders_total_sum / orders_count",
    "pay_per_order": "courier_order_sum / orders_count",
    "tips_per_order": "courier_tips_sum / orders_count",
}
# A payee's own median gets 50% weight once they have this many other periods.
PRIOR_PERIODS = 5
# The distance from the 10th to the 90th percentile of a normal distribution, in standard deviations.
INTERDECILE_RANGE_SIGMAS = 2.563
# Differences below about 5% are never anomalous, even for a signal with very low variance.
MIN_STDDEV = 0.05

_PAYOUT_KEY = ["payee_type", "payee_id", "period_start"]


def score_payouts(settlements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per payout, ranked within its payee type so that ``place`` 1 is the most anomalous.

    ``anomaly_score`` is the L2 norm of the robust z-scores of the payout's signals. ``main_signal`` is the
    signal with the largest absolute z-score, and ``main_deviation`` is its signed z-score.
    """
    month_start = "make_date(settlement_year, settlement_month, 1)"
    signals = materialize(
        _extract_signals(
            settlements, "restaurant", "settlement_date", RESTAURANT_SIGNALS
        ).union(_extract_signals(ledger, "courier", month_start, COURIER_SIGNALS))
    )
    scores = (
        _with_robust_z_score(signals)
        .groupBy(*_PAYOUT_KEY, "reward_sum")
        .agg(
            F.expr("round(sqrt(sum(deviation * deviation)), 6) AS anomaly_score"),
            F.expr("max_by(signal, struct(abs(deviation), signal)) AS main_signal"),
            F.expr(
                "max_by(deviation, struct(abs(deviation), signal)) AS main_deviation"
            ),
        )
    )
    scores = materialize(scores).withColumn("calm", -F.col("anomaly_score"))
    return scan(
        scores,
        ["payee_type"],
        ["calm", "payee_id", "period_start"],
        place=running_sum("1"),
    ).drop("calm")


def _with_robust_z_score(signals: DataFrame) -> DataFrame:
    """Add ``deviation``, the robust z-score of each value relative to the payee's expected value."""
    group_cols = ["payee_type", "signal"]
    # Rounded logarithms have low cardinality, so exact percentiles are cheap and, unlike approximate ones, deterministic.
    baselines = signals.groupBy(group_cols).agg(
        F.percentile(F.round("value", 3), [0.1, 0.5, 0.9]).alias("usual")
    )
    # A payee has at most one payout a day, so this window is small.
    payee_window = Window.partitionBy(*group_cols, "payee_id")
    # Broadcast the baselines, which have only one row per payee type and signal.
    return (
        signals.join(F.broadcast(baselines), group_cols)
        .withColumns(
            {
                "own": F.median("value").over(payee_window),
                "others": F.count("*").over(payee_window) - 1,
            }
        )
        .withColumn(
            "expected",
            F.expr(
                f"usual[1] + (own - usual[1]) * others / (others + {PRIOR_PERIODS})"
            ),
        )
        .withColumn(
            "spread",
            F.expr(
                f"greatest((usual[2] - usual[0]) / {INTERDECILE_RANGE_SIGMAS}, {MIN_STDDEV})"
            ),
        )
        .withColumn("deviation", F.expr("(value - expected) / spread"))
    )


def _extract_signals(
    mart: DataFrame, payee_type: str, period_expr: str, signals: dict[str, str]
) -> DataFrame:
    """Unpivot to one row per payout and signal, applying a sign-preserving log transform (asinh)."""
    stack_args = ", ".join(
        f"'{name}', asinh(double({expr}))" for name, expr in signals.items()
    )
    return mart.selectExpr(
        f"'{payee_type}' AS payee_type",
        f"{payee_type}_id AS payee_id",
        f"{period_expr} AS period_start",
        f"{payee_type}_reward_sum AS reward_sum",
        f"stack({len(signals)}, {stack_args}) AS (signal, value)",
    )
