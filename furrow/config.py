"""Defaults shared by the operators: horizon, embargo, folds, thresholds and cohort cut-offs."""

from __future__ import annotations

from dataclasses import dataclass

# Expanding walk-forward folds: six half-years and a final full year, as (start, end) ISO dates.
DEFAULT_FOLDS: tuple[tuple[str, str], ...] = (
    ("2023-01-01", "2023-06-30"),
    ("2023-07-01", "2023-12-31"),
    ("2024-01-01", "2024-06-30"),
    ("2024-07-01", "2024-12-31"),
    ("2025-01-01", "2025-06-30"),
    ("2025-07-01", "2025-12-31"),
    ("2026-01-01", "2026-12-31"),
)

# Model features: lagged returns, rolling deviation and volatility, season and calendar columns.
FEATURES: tuple[str, ...] = (
    "ret1", "ret2", "ret3", "ret5", "ret10", "ret20",
    "dev5", "dev20", "dev60",
    "vol5", "vol20", "vol60",
    "doy_sin", "doy_cos", "seas_dev",
    "month", "dayofweek",
    "days_to_major_holiday", "days_since_major_holiday", "days_since_solar_term",
    "item_code",
)
CATEGORICAL_FEATURES: tuple[str, ...] = ("month", "dayofweek", "item_code")

# Confidence thresholds swept by the reports: 0.00 to 0.40 in steps of 0.05, written as literals.
SWEEP_THRESHOLDS: tuple[float, ...] = (0.0, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4)


@dataclass(frozen=True)
class PanelConfig:
    """Parameters of the forecasting panel."""

    horizon: int = 7                 # label looks this many trading rows ahead
    embargo_days: int = 10           # int(7 * 1.5): gap between training dates and a fold start
    purge: bool = False              # also drop training rows whose label date reaches the fold start
    threshold: float = 0.20          # confidence needed to act on a call
    stagnant_pct: float = 40.0       # share of unchanged prices that makes an item stagnant
    storable_days: int = 10          # shelf life that makes an active item storable
    folds: tuple[tuple[str, str], ...] = DEFAULT_FOLDS
    features: tuple[str, ...] = FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES


@dataclass(frozen=True)
class BoostingConfig:
    """Boosted-tree settings: many small steps, each a tree of few leaves."""

    max_iter: int = 502
    step_size: float = 0.014
    max_leaves: int = 15
    min_instances_per_node: int = 21
    penalty: float = 1.0             # L2, on leaf values
    max_bins: int = 64
    subsampling_rate: float = 1.0
    max_rows: int = 2_000_000        # training rows of one model; a sample of that size beyond
    seed: int = 0


PANEL = PanelConfig()
