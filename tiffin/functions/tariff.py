"""Fee and pay rules for both payout marts, as exact decimal expressions."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PayTier:
    """Pay rates for couriers with a monthly average rating of at least ``from_rating``."""

    from_rating: Decimal
    revenue_share: Decimal
    floor_per_order: Decimal


@dataclass(frozen=True)
class Tariff:
    """The platform's fee, the courier's share of tips, and the pay tiers by ascending rating."""

    fee_share: Decimal = Decimal("0.25")
    tip_share: Decimal = Decimal("0.95")
    tiers: tuple[PayTier, ...] = (
        PayTier(Decimal("0"), Decimal("0.05"), Decimal("100")),
        PayTier(Decimal("4"), Decimal("0.07"), Decimal("150")),
        PayTier(Decimal("4.5"), Decimal("0.08"), Decimal("175")),
        PayTier(Decimal("4.9"), Decimal("0.10"), Decimal("200")),
    )

    def __post_init__(self) -> None:
        thresholds = [tier.from_rating for tier in self.tiers]
        if not thresholds or thresholds != sorted(set(thresholds)):
            raise ValueError(
                "a tariff needs at least one pay tier, in ascending order of rating"
            )

    def processing_fee(self, revenue: Column) -> Column:
        return revenue * F.lit(self.fee_share)

    def restaurant_reward(self, revenue: Column, bonuses_paid: Column) -> Column:
        """Return revenue minus bonus payments and the processing fee. The result can be negative."""
        return revenue - bonuses_paid - self.processing_fee(revenue)

    def tier(self, rating_sum: Column, rating_count: Column) -> Column:
        """Return the 1-based pay tier. Comparing sums avoids rounding an average up into a higher tier."""
        thresholds_met = (
            rating_sum >= rating_count * F.lit(tier.from_rating)
            for tier in self.tiers[1:]
        )
        return sum((is_met.cast("int") for is_met in thresholds_met), F.lit(1))

    def floor_pay(self, tier: Column, order_count: Column) -> Column:
        """Return the minimum monthly pay. The minimum applies to the monthly total, not to each order."""
        return order_count * F.element_at(
            F.lit([pay_tier.floor_per_order for pay_tier in self.tiers]), tier
        )

    def share_pay(self, tier: Column, revenue: Column) -> Column:
        return revenue * F.element_at(
            F.lit([pay_tier.revenue_share for pay_tier in self.tiers]), tier
        )

    def courier_pay(self, tier: Column, order_count: Column, revenue: Column) -> Column:
        return F.greatest(
            self.floor_pay(tier, order_count), self.share_pay(tier, revenue)
        )

    def courier_reward(self, pay: Column, tips: Column) -> Column:
        return pay + tips * F.lit(self.tip_share)


STANDARD_TARIFF = Tariff()
