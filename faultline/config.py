"""Default parameters shared by the build, preprocessing and training jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Model inputs in the order they enter each window vector.
MODEL_FEATURES = (
    "level",
    "failures_7d",
    "failures_30d",
    "failures_90d",
    "maint_7d",
    "maint_30d",
    "maint_90d",
    "days_since_failure",
    "days_since_maint",
    "month_sin",
    "month_cos",
)

# Columns of the feature table, in storage order, with their SQL types.
FEATURE_TABLE_COLUMNS = (
    ("date", "date"),
    ("machine", "string"),
    ("component", "string"),
    ("machine_num", "int"),
    ("machine_level", "int"),
    ("component_num", "int"),
    ("level", "int"),
    ("failure", "int"),
    ("maintenance", "int"),
    ("failures_7d", "int"),
    ("failures_30d", "int"),
    ("failures_90d", "int"),
    ("maint_7d", "int"),
    ("maint_30d", "int"),
    ("maint_90d", "int"),
    ("days_since_failure", "int"),
    ("days_since_maint", "int"),
    ("has_mtbf", "int"),
    ("days_in_repair", "int"),
    ("rul", "int"),
    ("mtbf", "double"),
    ("month_sin", "double"),
    ("month_cos", "double"),
    ("wear_ratio", "double"),
)

FEATURE_TABLE_SCHEMA = ", ".join(f"{n} {t}" for n, t in FEATURE_TABLE_COLUMNS)

# Trailing windows, in days, of the failure and maintenance counts.
TRAILING_WINDOWS = (7, 30, 90)


@dataclass(frozen=True)
class BuildParams:
    """Scope of a feature build.

    start_year: first calendar year of the panel (panel starts on 1 January).
    end: last declaration day admitted into scope; None keeps far-future dates.
    min_failures: orders a component needs to be modelled.
    """

    start_year: int = 2023
    end: dt.date | None = dt.date(2024, 6, 30)
    min_failures: int = 2

    @property
    def start(self) -> dt.date:
        return dt.date(self.start_year, 1, 1)

    @property
    def anchor(self) -> dt.date:
        """Day before the panel start: the 'last event' before any event."""
        return dt.date(self.start_year - 1, 12, 31)


@dataclass(frozen=True)
class SequenceParams:
    """Preprocessing parameters with their allowed ranges."""

    lookback: int = 21
    max_rul: int = 30
    weight_factor: float = 4.0
    val_ratio: float = 0.15
    test_ratio: float = 0.15

    RANGES = {
        "lookback": (3, 180),
        "max_rul": (5, 365),
        "weight_factor": (0, 50),
        "val_ratio": (0.05, 0.4),
        "test_ratio": (0.05, 0.4),
    }

    def validate(self) -> "SequenceParams":
        for name, (lo, hi) in self.RANGES.items():
            value = getattr(self, name)
            if value is None or not (lo <= value <= hi):
                raise ValueError(f"{name}={value!r} is outside its allowed range [{lo}, {hi}]")
        return self


ALERT_DAYS = 10
SEED = 42
