"""Soft-margin support vector classifier with an RBF kernel.

The kernel is approximated by random Fourier features (Rahimi and Recht, 2007). A row has
hundreds of them, so they are computed from the row where they are needed and never stored.
The weights are found by Newton's method: a pass over the rows gives the loss, its gradient and
its curvature, and a few passes are enough, while gradient steps alone need hundreds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The hinge loss has a corner at margin 1, which is rounded within these distances in turn.
# The first is above 1, so that every row bends the loss at the start, where all margins are 0.
ROUNDED_WITHIN = (1.5, 0.1)
# The fit ends when a step would lower the loss by less than this share of it.
TOLERANCE = 1e-4
MOST_STEPS = 20


@dataclass
class FourierMap:
    """Random Fourier features of min-max scaled columns: sqrt(2/D) cos(W x + b), then a constant 1."""

    low: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    gamma: float

    @property
    def components(self) -> int:
        return len(self.offsets)

    def function(self) -> Callable[[np.ndarray], np.ndarray]:
        low, scale, weights, offsets = self.low, self.scale, self.weights.T, self.offsets

        def features(x: np.ndarray) -> np.ndarray:
            out = np.ones((len(x), len(offsets) + 1))
            # Single precision is far faster here, and exact enough for angles; sums stay double.
            angles = (((x - low) * scale) @ weights + offsets).astype(np.float32)
            out[:, :-1] = math.sqrt(2.0 / len(offsets)) * np.cos(angles, out=angles)
            return out

        return features


def fit_fourier_map(train: DataFrame, features: Sequence[str], seed: int, components: int, gamma: float | None = None) -> FourierMap:
    """Random Fourier features of an RBF kernel, fitted on training rows.

    Features are scaled with training minima and maxima. gamma defaults to
    1 / (features x variance of all scaled training cells). W ~ Normal(0, 2 gamma),
    b ~ Uniform(0, 2 pi), both from a seeded generator.
    """
    columns = [F.col(c).cast("double") for c in features]
    ends = train.agg(*[F.min(c) for c in columns], *[F.max(c) for c in columns]).first()
    low, high = np.array(ends[: len(columns)], float), np.array(ends[len(columns):], float)
    scale = np.where(high > low, 1.0 / np.where(high > low, high - low, 1.0), 0.0)
    if gamma is None:
        scaled = [(c - F.lit(float(lo))) * F.lit(float(s)) for c, lo, s in zip(columns, low, scale)]
        cells = train.agg(*[F.avg(c) for c in scaled], *[F.var_pop(c) for c in scaled]).first()
        means, variances = np.array(cells[: len(scaled)], float), np.array(cells[len(scaled):], float)
        variance = float(variances.mean() + means.var())
        gamma = 1.0 / (len(features) * variance) if variance > 0 else 1.0
    rng = np.random.default_rng(seed)
    weights = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, len(features)))
    return FourierMap(low, scale, weights, rng.uniform(0.0, 2.0 * math.pi, size=components), gamma)


def hinge_sums(
    rows: DataFrame, features: Sequence[str], label: str, kernel: FourierMap, weights: np.ndarray, width: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Sum over all rows of the rounded hinge loss at `weights`, its gradient and its second derivatives."""
    names, size, expand = list(features), len(weights), kernel.function()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loss, gradient, curvature = 0.0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            signed = expand(batch[names].to_numpy(float)) * (2.0 * batch[label].to_numpy(float) - 1.0)[:, None]
            margin = signed @ weights
            slope = np.clip((1.0 + width - margin) / (2.0 * width), 0.0, 1.0)
            loss += np.where(slope < 1.0, width * slope**2, 1.0 - margin).sum()
            gradient -= slope @ signed
            bent = signed[(slope > 0.0) & (slope < 1.0)]
            curvature += bent.T @ bent / (2.0 * width)
        yield pd.DataFrame({"sums": [np.concatenate([[loss], gradient, curvature.ravel()]).tobytes()]})

    # One row a partition, and a fit has few of them.
    parts = rows.select(*names, label).mapInPandas(run, "sums binary").collect()
    total = sum(np.frombuffer(bytes(part["sums"])) for part in parts)
    return float(total[0]), total[1 : size + 1], total[size + 1 :].reshape(size, size)


def fit_hinge(rows: DataFrame, features: Sequence[str], label: str, kernel: FourierMap, c: float, n: int) -> np.ndarray:
    """Weights, the constant's last, with the least mean hinge loss of `n` rows plus |w|^2 / (2 c n)."""
    penalty = np.full(kernel.components + 1, 1.0 / (c * n))
    penalty[-1] = 0.0

    def at(weights: np.ndarray, width: float) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, curvature = hinge_sums(rows, features, label, kernel, weights, width)
        return loss / n + penalty @ weights**2 / 2.0, gradient / n + penalty * weights, curvature / n + np.diag(penalty)

    weights = np.zeros(kernel.components + 1)
    for width in ROUNDED_WITHIN:
        loss, gradient, curvature = at(weights, width)
        for _ in range(MOST_STEPS):
            # The small addition keeps directions in which no row lies near the corner solvable.
            step = np.linalg.solve(curvature + 1e-9 * np.eye(len(weights)), gradient)
            gain, length = gradient @ step, 1.0
            if gain <= TOLERANCE * loss:
                break
            new = at(weights - step, width)
            while new[0] > loss - 1e-4 * length * gain and length > 1e-3:
                length /= 2.0
                new = at(weights - length * step, width)
            if new[0] >= loss:
                break
            weights = weights - length * step
            loss, gradient, curvature = new
    return weights


def signed_margin(features: Sequence[str], kernel: FourierMap, weights: np.ndarray) -> Column:
    """Signed distance from the separating surface, in units of the margin."""
    expand = kernel.function()

    @F.pandas_udf("double")
    def margin(*columns: pd.Series) -> pd.Series:
        return pd.Series(expand(np.column_stack([c.to_numpy(float) for c in columns])) @ weights)

    return margin(*[F.col(c).cast("double") for c in features])
