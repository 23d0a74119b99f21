"""Grown trees as standard MLlib models, by way of the files that MLlib saves and loads."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.ml import Estimator, Transformer
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import SparkSession

from fillrate.models.binning import Bins
from fillrate.models.growing import LINES, Ensemble, Node, variance
from fillrate.toolkit import files
from fillrate.toolkit.scratch import create_scratch_dir, create_small_dataframe

_NODE_DDL = (
    "id INT, prediction DOUBLE, impurity DOUBLE, impurityStats ARRAY<DOUBLE>, rawCount BIGINT, "
    "gain DOUBLE, leftChild INT, rightChild INT, "
    "split STRUCT<featureIndex INT, leftCategoriesOrThreshold ARRAY<DOUBLE>, numCategories INT>"
)


def to_mllib_model(
    spark: SparkSession,
    regressor: Estimator,
    trees: Ensemble,
    inputs: Sequence[Bins],
    width: int,
) -> Transformer:
    """The regressor's model with the given trees, for feature vectors of some ``width``."""
    folder = create_scratch_dir(spark)
    settings = {
        param.name: value for param, value in regressor.extractParamMap().items()
    }

    def write(name: str, records: list[dict[str, Any]], ddl: str) -> None:
        create_small_dataframe(spark, records, ddl).coalesce(1).write.parquet(
            f"{folder}/{name}"
        )

    def metadata(kind: type, uid: str, **more: Any) -> str:
        described = {
            "class": f"org.apache.spark.ml.regression.{kind.__name__}",
            "timestamp": int(files.utc_now().timestamp() * 1000),
            "sparkVersion": spark.version,
            "uid": uid,
            "paramMap": {"impurity": regressor.getImpurity()},
            "defaultParamMap": {},
        }
        return json.dumps(described | more)

    if isinstance(regressor, GBTRegressor):
        kind, nodes, members = GBTRegressionModel, [], []
        for at, (root, weight) in enumerate(trees):
            nodes += [
                {"treeID": at, "nodeData": node}
                for node in _iter_node_records(root, inputs)
            ]
            member = metadata(DecisionTreeRegressionModel, f"{regressor.uid}_{at}")
            members.append({"treeID": at, "metadata": member, "weights": weight})
        write("data", nodes, f"treeID INT, nodeData STRUCT<{_NODE_DDL}>")
        write("treesMetadata", members, "treeID INT, metadata STRING, weights DOUBLE")
    else:
        kind = DecisionTreeRegressionModel
        write("data", list(_iter_node_records(trees[0][0], inputs)), _NODE_DDL)
    whole = metadata(
        kind, regressor.uid, paramMap=settings, numFeatures=width, numTrees=len(trees)
    )
    files.write_text(spark, f"{folder}/metadata/part-00000", whole)
    return kind.load(folder)


def _iter_node_records(root: Node, inputs: Sequence[Bins]) -> Iterator[dict[str, Any]]:
    numbers = {node: number for number, node in enumerate(root.nodes())}
    for node, number in numbers.items():
        left, right = [numbers[child] for child in node.children] or (-1, -1)
        bins = inputs[node.input]
        if not node.children:
            split = -1, [], -1
        elif node.left_if_set is None:
            split = bins.slot, [float(bins.edges[node.bin])], -1
        else:
            split = bins.slot + node.bin, [float(node.left_if_set)], 2
        yield {
            "id": number,
            "prediction": node.mean,
            "impurity": float(variance(node.sums)),
            "impurityStats": node.sums[:LINES].tolist(),
            "rawCount": int(node.sums[LINES]),
            "gain": node.gain,
            "leftChild": left,
            "rightChild": right,
            "split": split,
        }
