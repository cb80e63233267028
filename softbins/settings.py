"""Fit parameters and their validation rules."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

EQUI_FREQUENCY = "EquiFreqPerPartition"
EQUI_WIDTH = "EquiWidth"

# Allowed values of the two string options. Matching is ASCII case-insensitive.
ALLOWED_NAMES = {
    "impurity": ("Entropy", "FuzzyEntropy"),
    "strategy": (EQUI_FREQUENCY, EQUI_WIDTH),
}

# Each check takes a Python number or a Spark column, and rejects NaN in both cases.
RANGE_CHECKS = {
    "max_bins": lambda x: x >= 1,
    "min_info_gain": lambda x: (x >= 0) & (x <= math.inf),
    "sample_fraction": lambda x: (x > 0) & (x <= 1),
    "min_instances_ratio": lambda x: (x >= 0) & (x <= 1),
}


def canonical_name(parameter: str, name: str) -> str:
    """Return the canonical form of an impurity or strategy name, or raise ``ValueError`` if it is unknown."""
    for allowed_name in ALLOWED_NAMES[parameter]:
        if name.isascii() and name.lower() == allowed_name.lower():
            return allowed_name
    raise ValueError(
        f"{parameter} must be one of {', '.join(ALLOWED_NAMES[parameter])}, not {name!r}"
    )


def require_in_range(parameter: str, value: float) -> None:
    """Raise ``ValueError`` if a numeric parameter is out of range."""
    if not RANGE_CHECKS[parameter](value):
        raise ValueError(f"{parameter} is out of range: {value}")


@dataclass(frozen=True)
class FitSettings:
    """Parameters for fitting fuzzy sets. Values are validated on construction, before any data is read.

    Attributes:
        num_features: Expected vector length; defaults to the most common length in the data.
        num_classes: Expected number of classes, validated against the data if given.
        categorical: Indexes of the categorical features, which are excluded from the fit.
        impurity: ``FuzzyEntropy`` or its alias ``Entropy``.
        max_bins: Bins per feature and shard, capped at the number of rows.
        strategy: How to generate candidate edges, ``EquiFreqPerPartition`` or ``EquiWidth``.
        min_info_gain: The information gain in bits that a split must exceed.
        sample_fraction: The fraction of rows, in (0, 1], sampled for candidate edges. Bin counts use all rows.
        min_instances_ratio: The fraction of rows, in [0, 1], that both sides of a split must exceed.
        shard_by: Shard key columns; equal-frequency candidate edges are computed per shard. Empty makes
            the whole table one shard; ``None`` makes each physical input split a shard.
        sample_key: Key column for deterministic sampling, independent of partitioning and row order.
        seed: Random seed for sampling.
    """

    num_features: int | None = None
    num_classes: int | None = None
    categorical: Iterable[int] = ()
    impurity: str = "FuzzyEntropy"
    max_bins: int = 1000
    strategy: str = EQUI_FREQUENCY
    min_info_gain: float = 1e-6
    sample_fraction: float = 1.0
    min_instances_ratio: float = 0.0
    shard_by: Sequence[str] | None = None
    sample_key: str | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        for parameter in RANGE_CHECKS:
            require_in_range(parameter, getattr(self, parameter))
        for parameter in ALLOWED_NAMES:
            object.__setattr__(
                self, parameter, canonical_name(parameter, getattr(self, parameter))
            )
        for parameter in ("num_features", "num_classes"):
            value = getattr(self, parameter)
            if value is not None and value < 1:
                raise ValueError(f"{parameter} is out of range: {value}")
        object.__setattr__(
            self, "categorical", tuple(sorted(set(map(int, self.categorical))))
        )
        if self.shard_by is not None:
            shard_columns = (
                [self.shard_by] if isinstance(self.shard_by, str) else self.shard_by
            )
            object.__setattr__(self, "shard_by", tuple(shard_columns))
        self._require_categorical_below(self.num_features or math.inf)

    def continuous(self, width: int) -> list[int]:
        """Return the continuous feature indexes for vectors of length ``width``."""
        self._require_categorical_below(width)
        return [feature for feature in range(width) if feature not in self.categorical]

    def _require_categorical_below(self, width: float) -> None:
        if not all(0 <= feature < width for feature in self.categorical):
            raise ValueError(
                f"categorical names a feature that doesn't exist: {self.categorical}"
            )
