"""Business and training settings, with their defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, dataclass, fields, is_dataclass, replace
from datetime import UTC, date, datetime
from itertools import pairwise
from typing import Any

from txnrisk.errors import SettingsError


def utc(value: str | date) -> datetime:
    """Parse an ISO date or timestamp into a UTC datetime. Values without an offset are treated as UTC."""
    parsed = datetime.fromisoformat(str(value))
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


@dataclass(frozen=True)
class SplitBoundaries:
    """Start time of each chronological split, and the end time of the last one."""

    train: datetime = utc("2019-01-01")
    tune: datetime = utc("2020-01-01")
    calibration: datetime = utc("2020-04-01")
    threshold: datetime = utc("2020-06-01")
    test: datetime = utc("2020-07-01")
    end: datetime = utc("2021-01-01")

    def __post_init__(self) -> None:
        if any(start >= end for start, end in pairwise(astuple(self))):
            raise SettingsError("split cutoffs must rise strictly")

    def periods(self) -> dict[str, tuple[datetime, datetime]]:
        """Return the half-open interval of each split, in chronological order."""
        names = [field.name for field in fields(self)]
        return dict(zip(names, pairwise(astuple(self))))


@dataclass(frozen=True)
class Thresholds:
    """Fraud probabilities at or above which a transaction is reviewed or blocked."""

    review: float = 0.30
    block: float = 0.75

    def __post_init__(self) -> None:
        if not 0 <= self.review < self.block <= 1:
            raise SettingsError(
                f"the review threshold ({self.review}) must be below the block threshold "
                f"({self.block}), and both must lie between 0 and 1"
            )


@dataclass(frozen=True)
class CostSettings:
    """Decision costs in dollars, and the constraints a feasible policy must satisfy."""

    review_cost: float = 5.0
    review_capture_rate: float = 0.80
    false_block_cost: float = 25.0
    max_review_rate: float = 0.05
    max_block_rate: float = 0.01
    min_dollar_capture: float = 0.80


@dataclass(frozen=True)
class PromotionGateSettings:
    """Criteria a challenger must meet, relative to the baseline model, to be promoted."""

    baseline: str = "logistic_regression"
    min_pr_auc_ratio: float = 1.02
    max_cost_ratio: float = 0.98
    max_calibration_error: float = 0.03


@dataclass(frozen=True)
class MonitoringSettings:
    """Alert thresholds for drift and live model performance."""

    psi_warning: float = 0.10
    psi_critical: float = 0.20
    js_warning: float = 0.10
    min_labels: int = 200
    min_fraud_labels: int = 20
    min_pr_auc_ratio: float = 0.90
    max_cost_ratio: float = 1.15


@dataclass(frozen=True)
class TimelinessSettings:
    """Limits on how far a live event's timestamp may lag or lead its arrival time."""

    max_age_hours: float = 24
    max_lead_minutes: float = 5


@dataclass(frozen=True)
class TrainingSettings:
    """Model hyperparameters and search budgets. The defaults correspond to a full run."""

    seed: int = 42
    forest_trees: int = 300
    # 0 means unlimited depth.
    forest_depth: int = 0
    forest_min_leaf: int = 2
    boosting_rounds: int = 350
    boosting_depth: int = 7
    boosting_leaves: int = 63
    leaf_penalty: float = 2.0
    # Sample size for boosted trees, redrawn from all rows by gradient-based sampling; 0 disables sampling.
    draw_rows: int = 32_768
    rounds_per_draw: int = 25
    search_trials: int = 20
    search_rounds: tuple[int, int] = (150, 550)
    search_rows: int = 250_000
    min_isotonic_frauds: int = 100

    def __post_init__(self) -> None:
        positive_fields = "forest_trees forest_min_leaf boosting_rounds boosting_depth leaf_penalty rounds_per_draw".split()
        if invalid_fields := [
            name for name in positive_fields if getattr(self, name) <= 0
        ]:
            raise SettingsError(f"{', '.join(invalid_fields)} must be above 0")


@dataclass(frozen=True)
class Settings:
    """All job configuration except data locations."""

    pseudonym_salt: str = "portfolio-v1"
    label_delay_days: float = 7
    snapshot_days: float = 30
    threshold_version: str = "business-policy-v1"
    splits: SplitBoundaries = SplitBoundaries()
    thresholds: Thresholds = Thresholds()
    costs: CostSettings = CostSettings()
    gates: PromotionGateSettings = PromotionGateSettings()
    monitoring: MonitoringSettings = MonitoringSettings()
    timeliness: TimelinessSettings = TimelinessSettings()
    training: TrainingSettings = TrainingSettings()

    def __post_init__(self) -> None:
        if self.label_delay_days < 0:
            raise SettingsError("the label delay cannot be negative")


DEFAULT_SETTINGS = Settings()

# The same data, protocol and search ranges as a full run, with smaller preset models and fewer trials.
QUICK_SETTINGS = Settings(
    training=TrainingSettings(forest_trees=40, boosting_rounds=20, search_trials=2)
)

PROFILES = {"full": DEFAULT_SETTINGS, "quick": QUICK_SETTINGS}


def apply_overrides(settings: Any, overrides: Mapping[str, Any]) -> Any:
    """Return a copy of `settings` with overrides applied. Nested mappings are applied recursively."""
    field_names = {field.name for field in fields(settings)}
    changes = {}
    for name, value in overrides.items():
        if name not in field_names:
            raise SettingsError(
                f"unknown setting {name!r}; known here: {', '.join(sorted(field_names))}"
            )
        current = getattr(settings, name)
        if is_dataclass(current):
            changes[name] = apply_overrides(current, value)
        elif isinstance(current, datetime):
            changes[name] = utc(value)
        else:
            changes[name] = tuple(value) if isinstance(current, tuple) else value
    return replace(settings, **changes)
