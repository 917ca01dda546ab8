"""Kernel smoothing implemented with window functions.

The Epanechnikov kernel 1 - d^2 is a polynomial in the distance d, so every kernel-weighted sum
expands into plain window sums. This avoids self-joins, collecting neighbours and filling gaps.
"""

from dataclasses import dataclass
from math import comb

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

# Regularises the slope toward 0 when the points span only a small part of the kernel.
_SLOPE_DAMPING = 0.005


@dataclass(frozen=True)
class Smoother:
    """Smooths over the integer column `position`, grouped by `keys`, with bandwidth `half_width`."""

    keys: tuple[str, ...]
    position: str
    half_width: int

    def mean(self, value: Column, weight: Column) -> Column:
        """Return the locally weighted mean, or null if no neighbour has any weight."""
        return try_divide(self._sum(value * weight), self._sum(weight))

    def line(self, value: Column, weight: Column) -> Column:
        """Return the local linear fit, which unlike the mean follows trends at the boundaries."""
        total_weight = self._sum(weight)
        mean_distance = self._sum(weight, 1) / total_weight
        mean_value = self._sum(value * weight) / total_weight
        variance = self._sum(weight, 2) / total_weight - mean_distance * mean_distance
        covariance = (
            self._sum(value * weight, 1) / total_weight - mean_distance * mean_value
        )
        return mean_value - mean_distance * covariance / (variance + _SLOPE_DAMPING)

    def _sum(self, term: Column, power: int = 0) -> Column:
        """Sum term * d^power * (1 - d^2) over the window."""
        return self._moment(term, power) - self._moment(term, power + 2)

    def _moment(self, term: Column, power: int) -> Column:
        radius = self.half_width - 1
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(self.position)
            .rangeBetween(-radius, radius)
        )
        scaled_position = col(self.position) / self.half_width
        return sum(
            comb(power, k)
            * (-scaled_position) ** (power - k)
            * F.sum(term * scaled_position**k).over(window)
            for k in range(power + 1)
        )
