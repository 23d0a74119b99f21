"""Tests for loading and validating settings files."""

import json
from dataclasses import asdict
from pathlib import Path

import pytest

from fillrate.errors import InvalidDataError
from fillrate.settings import DEFAULT_SETTINGS, ReviewThresholds, Settings


def test_bundled_settings_file_matches_defaults():
    pytest.importorskip("yaml")
    text = (Path(__file__).parents[1] / "configs" / "settings.yaml").read_text()
    assert Settings.from_text(text) == DEFAULT_SETTINGS


def test_settings_round_trip_through_json():
    settings = Settings(
        strict=False, human_review=ReviewThresholds(high_value_shortfall=None)
    )
    assert Settings.from_text(json.dumps(asdict(settings))) == settings


def test_missing_keys_use_defaults_and_descriptive_keys_are_allowed():
    descriptive_config = {
        "target": {"name": "rate"},
        "monitoring": {"update_frequency": "monthly"},
    }
    settings = Settings.from_mapping(
        descriptive_config | {"human_review": {"fulfillment_rate_lt": 0.3}}
    )
    assert settings == Settings(human_review=ReviewThresholds(fulfillment_rate_lt=0.3))


@pytest.mark.parametrize(
    "values",
    [
        {"human_review": {"fulfilment_rate_lt": 0.3}},
        {"risk_bands": {"critical_lt": 0.6}},
        {"training": {"test_share": 1}},
    ],
)
def test_rejects_unknown_keys_and_invalid_values(values):
    with pytest.raises(InvalidDataError):
        Settings.from_mapping(values)
