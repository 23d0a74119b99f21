"""Business thresholds and model settings, with their defaults."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import Any

from fillrate.errors import InvalidDataError, MissingInputError

try:
    import yaml
except ImportError:
    yaml = None


@dataclass(frozen=True)
class RiskBands:
    """Exclusive upper bounds of the risk bands. A rate at or above ``low_lt`` is OK."""

    critical_lt: float = 0.25
    high_lt: float = 0.50
    medium_lt: float = 0.75
    low_lt: float = 0.99

    def __post_init__(self) -> None:
        if (
            not 0
            < self.critical_lt
            <= self.high_lt
            <= self.medium_lt
            <= self.low_lt
            <= 1
        ):
            raise InvalidDataError("Risk band limits must ascend within (0, 1].")


@dataclass(frozen=True)
class ReviewThresholds:
    """Thresholds for flagging a prediction for human review. ``None`` disables a rule.

    The rate and shortfall thresholds trigger a review. The two history thresholds only add a
    review reason to an order line that is already flagged.
    """

    fulfillment_rate_lt: float | None = 0.40
    high_value_shortfall: float | None = 500_000.0
    zero_stock_rate_gt: float | None = 0.70
    po_short_receipt_rate_gte: float | None = 0.90


# Review thresholds for the product-mean model, which has no stock or purchase history features.
SIMPLE_REVIEW = ReviewThresholds(0.50, 100_000.0, None, None)


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for the holdout split and the gradient-boosted candidate model.

    A category with at least ``min_leaf_lines`` training rows is one-hot encoded; a rarer one could
    never be split on. Training time and memory grow with the number of indicators, so only the
    ``max_indicators`` most frequent are kept. The training report counts what was left unencoded.
    """

    test_share: float = 0.2
    seed: int = 42
    trees: int = 80
    learning_rate: float = 0.03
    max_depth: int = 2
    min_leaf_lines: int = 30
    max_indicators: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1 or self.max_indicators < 0:
            raise InvalidDataError(
                "test_share must lie in (0, 1), and max_indicators from 0 up."
            )


@dataclass(frozen=True)
class ReleaseCriteria:
    """Thresholds a model's logged predictions must meet for promotion out of development."""

    critical_high_recall_gte: float = 0.55
    review_rate_lte: float = 0.25


@dataclass(frozen=True)
class MonitoringSettings:
    """Monitoring thresholds that trigger retraining or an investigation.

    Drift is measured against a baseline period: the first ``base_deliveries`` monthly batches.
    """

    mae_degradation_trigger_pct: float = 15
    base_deliveries: int = 6
    product_mix_distance_gt: float = 0.35
    psi_gt: float = 0.25
    review_precision_drop_pct: float = 10
    new_decisions_gte: int = 500

    @property
    def mae_ratio_gt(self) -> float:
        """The ratio of current MAE to training MAE above which a model is due for retraining."""
        return (100 + self.mae_degradation_trigger_pct) / 100


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration.

    A ``strict`` run fails on any validation error; a lenient run quarantines invalid sales rows and
    continues. ``data`` maps table names to file paths, overriding the default locations.
    With ``allow_over_receipt``, receiving more than was ordered does not fail a monthly batch.
    """

    strict: bool = True
    allow_over_receipt: bool = False
    data: dict[str, str] = field(default_factory=dict)
    risk_bands: RiskBands = RiskBands()
    human_review: ReviewThresholds = ReviewThresholds()
    training: TrainingSettings = TrainingSettings()
    release: ReleaseCriteria = ReleaseCriteria()
    monitoring: MonitoringSettings = MonitoringSettings()

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from nested mappings. Missing keys keep their defaults."""
        kwargs = _filter_known_keys(cls, values)
        for name, section_cls in _SECTIONS.items():
            kwargs[name] = section_cls(
                **_filter_known_keys(section_cls, kwargs.get(name) or {})
            )
        return cls(**kwargs)

    @classmethod
    def from_text(cls, text: str) -> Settings:
        """Parse settings from JSON, or from YAML if PyYAML is installed."""
        if text.lstrip().startswith("{"):
            return cls.from_mapping(json.loads(text))
        if yaml is None:
            raise MissingInputError(
                "YAML settings need PyYAML; install it or use JSON."
            )
        return cls.from_mapping(yaml.safe_load(text) or {})


DEFAULT_SETTINGS = Settings()
LENIENT_SETTINGS = Settings(strict=False)

_SECTIONS = {
    "risk_bands": RiskBands,
    "human_review": ReviewThresholds,
    "training": TrainingSettings,
    "release": ReleaseCriteria,
    "monitoring": MonitoringSettings,
}

# Documentation-only keys that are allowed in a settings file but not used by any job.
_DESCRIPTIVE_KEYS = {"target", "update_frequency"}


def _filter_known_keys(section_cls: type, values: Mapping[str, Any]) -> dict[str, Any]:
    field_names = {f.name for f in fields(section_cls)}
    unknown_keys = sorted(set(values) - field_names - _DESCRIPTIVE_KEYS)
    if unknown_keys:
        raise InvalidDataError(f"Unknown settings: {', '.join(unknown_keys)}.")
    return {name: value for name, value in values.items() if name in field_names}
