"""Deploy the trained model to staging. This module never promotes a model to production."""

from __future__ import annotations

import logging
import posixpath
from typing import Any, NamedTuple

from fillrate.functions.metrics import GATE_COLUMN
from fillrate.jobs.workspace import Workspace
from fillrate.models.trees import TreeModel
from fillrate.settings import Settings
from fillrate.toolkit import files

logger = logging.getLogger(__name__)

# Reason recorded in the manifest when the model fails the promotion gate.
BLOCK_REASON = "Candidate model did not beat the baseline MAE by the required 10%."


class Staged(NamedTuple):
    """The model, settings and manifest deployed to staging."""

    model: TreeModel
    settings: Settings
    manifest: dict[str, Any]


def deploy_to_staging(
    workspace: Workspace, candidate: Workspace | None = None
) -> dict[str, Any]:
    """Copy the model, report and settings into a new bundle and return its manifest.

    The manifest is written last, so it always points to a complete bundle. Earlier bundles are
    retained for rollback. A failed promotion gate does not block staging. Pass ``candidate`` to
    stage a retrained model from another workspace instead of the one in ``workspace``.
    """
    spark = workspace.spark
    candidate = candidate or workspace
    artifacts = {
        "model": candidate.model,
        "metrics": candidate.training_report,
        "config": candidate.model_settings,
    }
    for name, path in artifacts.items():
        files.require_exists(
            spark, path, f"{name} to stage", "Run the training job first."
        )
    report = files.read_json(spark, candidate.training_report)
    promotion_check = report.get("promotion_check") or {}
    promotion_allowed = promotion_check.get(GATE_COLUMN) is True

    now = files.utc_now()
    manifest = {
        "deployment_stage": "staging",
        "deployment_timestamp": now.isoformat(),
        "model_version": report.get("model_version"),
        "production_promotion_allowed": promotion_allowed,
        "production_block_reason": None if promotion_allowed else BLOCK_REASON,
        "promotion_check": promotion_check,
    }
    manifest |= {
        f"{model}_metrics": report.get(model) or {}
        for model in ("baseline", "candidate")
    }
    for name, path in artifacts.items():
        relative_path = f"{now:%Y%m%dT%H%M%S%fZ}/{posixpath.basename(path)}"
        files.copy(spark, path, _resolve_manifest_path(workspace, relative_path))
        manifest[f"{name}_artifact"] = relative_path
    files.write_json(spark, workspace.manifest, manifest)
    logger.info(
        "Staged the model; promotion to production allowed: %s.", promotion_allowed
    )
    return manifest


def load_staged(workspace: Workspace) -> Staged:
    """Load the bundle referenced by the staging manifest."""
    spark = workspace.spark
    files.require_exists(
        spark, workspace.manifest, "staging manifest", "Run the staging job first."
    )
    manifest = files.read_json(spark, workspace.manifest)
    model = TreeModel.load(
        spark, _resolve_manifest_path(workspace, manifest["model_artifact"])
    )
    settings_path = _resolve_manifest_path(workspace, manifest["config_artifact"])
    files.require_exists(
        spark, settings_path, "staged settings", "Run the staging job again."
    )
    return Staged(
        model, Settings.from_mapping(files.read_json(spark, settings_path)), manifest
    )


def _resolve_manifest_path(workspace: Workspace, relative_path: str) -> str:
    return posixpath.join(posixpath.dirname(workspace.manifest), relative_path)
