"""Cumulative histograms with fixed, inclusive upper bounds and a final overflow bucket."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Histogram:
    """A histogram stored as one count column per bucket, so it can be merged by summing."""

    name: str
    bounds: Sequence[float]

    @property
    def columns(self) -> list[str]:
        return [f"{self.name}_le_{bucket}" for bucket in range(len(self.bounds) + 1)]

    @property
    def total(self) -> Column:
        return F.col(self.columns[-1])

    def observe(self, value: Column) -> dict[str, Column]:
        """Return the bucket count columns for one observation. Nulls are not counted."""
        conditions = [value <= bound for bound in self.bounds] + [value.isNotNull()]
        return {
            name: F.when(cond, 1).otherwise(0)
            for name, cond in zip(self.columns, conditions)
        }

    def merge(self) -> list[Column]:
        """Return aggregate expressions that sum the bucket counts."""
        return [F.sum(name).alias(name) for name in self.columns]

    def quantile(self, q: float) -> Column:
        """Estimate quantile ``q`` by interpolating within the first bucket that reaches its rank.

        The first bucket starts at 0, and a rank in the overflow bucket yields the highest bound.
        Returns null for an empty histogram.
        """
        rank = self.total * q
        estimate = F.when(self.total == 0, None)
        lower, prev_count = 0.0, F.lit(0)
        for upper, name in zip(self.bounds, self.columns):
            count = F.col(name)
            interpolated = lower + (upper - lower) * F.try_divide(
                rank - prev_count, count - prev_count
            )
            estimate = estimate.when(count >= rank, interpolated)
            lower, prev_count = upper, count
        return estimate.otherwise(lower)


# Bucket bounds for request latency (in seconds) and prediction confidence.
LATENCY = Histogram("latency", (0.01, 0.05, 0.1, 0.25, 0.5, 1.0, 2.0, 5.0, 10.0))
CONFIDENCE = Histogram("confidence", (0.5, 0.7, 0.8, 0.9, 0.95, 0.99, 1.0))
