"""MLlib tree models, each saved and applied as a single pipeline with its preprocessing."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock

from pyspark import RDD
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fillrate.columns import PREDICTION, TARGET
from fillrate.errors import MissingInputError
from fillrate.functions.rates import clip_rate
from fillrate.models import Model
from fillrate.models.baseline import compute_training_mean
from fillrate.models.binning import (
    Bins,
    TrainingBlock,
    binned_blocks,
    fit_bins,
    repartition_deterministically,
)
from fillrate.models.growing import GradientBooster
from fillrate.models.mllib_format import to_mllib_model
from fillrate.models.preprocessing import (
    FEATURES,
    Preprocessing,
    FeatureSlot,
    fit_preprocessing,
    prepared_column,
    get_feature_slots,
)
from fillrate.operators.datasets import WEIGHT, build_product_features
from fillrate.operators.lines import with_order_value
from fillrate.settings import TrainingSettings
from fillrate.toolkit import files
from fillrate.toolkit.joins import broadcast_if_small, lookup_join, add_missing_columns
from fillrate.toolkit.scratch import cached, materialize, get_checkpoint_dir
from fillrate.toolkit.session import run_concurrently


def boosted_trees(training: TrainingSettings = TrainingSettings()) -> GBTRegressor:
    """Create the candidate: shallow gradient-boosted trees that minimise absolute error."""
    return GBTRegressor(
        lossType="absolute",
        maxIter=training.trees,
        stepSize=training.learning_rate,
        maxDepth=training.max_depth,
        minInstancesPerNode=training.min_leaf_lines,
        seed=training.seed,
    )


def decision_tree(
    training: TrainingSettings = TrainingSettings(),
) -> DecisionTreeRegressor:
    """Create the second baseline: a single regression tree."""
    return DecisionTreeRegressor(
        maxDepth=6, minInstancesPerNode=training.min_leaf_lines, seed=training.seed
    )


def random_forest(
    training: TrainingSettings = TrainingSettings(),
) -> RandomForestRegressor:
    """Create an alternative candidate: a random forest trained on bootstrap samples."""
    return RandomForestRegressor(
        numTrees=20,
        maxDepth=7,
        minInstancesPerNode=training.min_leaf_lines,
        seed=training.seed,
    )


def histogram_boosting(training: TrainingSettings = TrainingSettings()) -> GBTRegressor:
    """Create an alternative candidate: fewer, deeper boosted trees over finely binned features."""
    return GBTRegressor(
        lossType="squared",
        maxBins=128,
        maxIter=12,
        stepSize=0.2,
        maxDepth=4,
        minInstancesPerNode=training.min_leaf_lines,
        seed=training.seed,
    )


@dataclass(frozen=True)
class TreeModel(Model):
    """Fitted preprocessing stages and regressor, persisted as a standard MLlib pipeline."""

    fitted: PipelineModel

    @property
    def version(self) -> str:
        """The fitted regressor's UID, which is stable across saving, staging and loading."""
        return self.fitted.stages[-1].uid

    def transform(self, dataset: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add the prediction, clipped to [0, 1], to a dataset containing the model's features."""
        scored = self.with_raw_score(dataset)
        return scored.select(
            *dataset.columns, clip_rate("prediction").alias(output_col)
        )

    def with_raw_score(self, dataset: DataFrame) -> DataFrame:
        """Add the preprocessed features and the pipeline's unclipped ``prediction``.

        Only the slots used in a split are populated, so the other features are never read.
        """
        prepared = self.fitted.stages[0].transform(dataset)
        vectors = prepared.withColumn(
            FEATURES, array_to_vector(expr(self._tested_values))
        )
        return self.fitted.stages[-1].transform(vectors).drop(FEATURES)

    def reads(self, column: str) -> bool:
        """Return whether any tree splits on the given column."""
        return any(slot.input == column for slot in self._tested_slots.values())

    @cached_property
    def _tested_slots(self) -> dict[int, FeatureSlot]:
        """The slots used in at least one split, keyed by feature vector index."""
        debug_string = self.fitted.stages[-1].toDebugString
        slots = get_feature_slots(self.fitted)
        return {
            int(idx): slots[int(idx)]
            for idx in re.findall(r"\(feature (\d+) ", debug_string)
        }

    @cached_property
    def _tested_values(self) -> str:
        """SQL for the feature vector up to the last used slot, with unused slots set to zero."""
        used_slots = self._tested_slots
        indices = range(max(used_slots, default=0) + 1)
        first, *rest = (
            _slot_value_sql(used_slots[idx]) if idx in used_slots else "0D"
            for idx in indices
        )
        # The lambda stops whole-stage codegen from fusing this step with the upstream join and the
        # downstream rules into a method too large for the JVM to JIT-compile. Its input is
        # interpreted, so only a single slot is passed through it.
        codegen_barrier = f"transform(array({first}), slot -> nvl(slot, 0D))[0]"
        return f"array({', '.join([codegen_barrier, *rest])})"

    def product_table(self, history: DataFrame | None) -> DataFrame:
        """Return the full product history, which supplies most of the model's features."""
        if history is None:
            raise MissingInputError(
                "A tree model needs the product history to score lines."
            )
        return history

    def predict(self, lines: DataFrame) -> DataFrame:
        """Derive the order value and add the prediction."""
        return self.transform(with_order_value(lines))

    def save(self, path: str) -> None:
        """Save the whole pipeline, overwriting any existing model."""
        self.fitted.write().overwrite().save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        """Load a model written by ``save``."""
        files.require_exists(
            spark, path, "trained model", "Run the training job first."
        )
        return cls(PipelineModel.load(path))


@dataclass(frozen=True)
class Trainer:
    """Preprocessed training data that can be reused to fit multiple regressors.

    If set, ``products`` holds the product-level features shared by all of a product's lines.
    """

    train_rows: int
    mean: float
    preprocessing: Preprocessing
    lines: DataFrame
    products: DataFrame | None = None
    _binnings: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _lock: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @property
    def vectors(self) -> DataFrame:
        """The training data as feature vectors and labels for MLlib's built-in regressors."""
        weight_cols = [WEIGHT] if WEIGHT in self.lines.columns else []
        lines = self.lines
        if self.products is not None:
            lines = lookup_join(
                lines, broadcast_if_small(self.products), "product", match_nulls=True
            )
        lines = repartition_deterministically(lines, self.train_rows)
        encoded = PipelineModel(self.preprocessing.fitted.stages[1:]).transform(lines)
        return encoded.select(FEATURES, col(TARGET).alias("label"), *weight_cols)

    def fit(self, regressor: Estimator) -> TreeModel:
        """Fit a regressor on all lines, using the weight column if present."""
        if _supports_histogram_training(regressor):
            model = self._grow(regressor)
        else:
            weight_params = (
                {regressor.weightCol: WEIGHT} if WEIGHT in self.lines.columns else {}
            )
            with cached(self.vectors) as vectors:
                model = regressor.fit(vectors, weight_params)
        return TreeModel(PipelineModel([*self.preprocessing.fitted.stages, model]))

    def _binned(
        self, max_bins: int, seed: int
    ) -> tuple[list[Bins], RDD[TrainingBlock]]:
        """Return the bins and binned blocks. Fits share the shuffle, but each caches its own RDD."""
        with self._lock:
            if (max_bins, seed) not in self._binnings:
                slots = get_feature_slots(self.preprocessing.fitted)
                lines, products = self.lines, self.products
                feature_bins = fit_bins(
                    lines, slots, self.train_rows, max_bins, seed, products
                )
                blocks = binned_blocks(lines, feature_bins, self.train_rows, products)
                self._binnings[max_bins, seed] = feature_bins, blocks
            feature_bins, blocks = self._binnings[max_bins, seed]
        return feature_bins, blocks.map(dict)

    def _grow(self, regressor: DecisionTreeRegressor | GBTRegressor) -> Transformer:
        slots = get_feature_slots(self.preprocessing.fitted)
        feature_bins, blocks = self._binned(regressor.getMaxBins(), regressor.getSeed())
        booster = GradientBooster(
            feature_bins,
            regressor.getMaxDepth(),
            regressor.getMinInstancesPerNode(),
            regressor.getMinInfoGain(),
        )
        boosting_args = ()
        if isinstance(regressor, GBTRegressor):
            loss = regressor.getLossType().lower()
            boosting_args = regressor.getMaxIter(), loss, regressor.getStepSize()
        ensemble = booster.fit(blocks, *boosting_args)
        return to_mllib_model(
            self.lines.sparkSession, regressor, ensemble, feature_bins, len(slots)
        )


@contextmanager
def trainer(
    train: DataFrame,
    training: TrainingSettings = TrainingSettings(),
    history: DataFrame | None = None,
) -> Iterator[Trainer]:
    """Yield a ``Trainer`` for materialized lines. Each fit caches only the representation it needs.

    Passing the product ``history`` separately produces the same models as pre-joining it, but its
    features are then counted, imputed and binned once per product instead of once per line.
    """
    spark = train.sparkSession
    # MLlib only truncates lineage between iterations if a checkpoint directory is set.
    get_checkpoint_dir(spark)
    products = (
        None if history is None else materialize(build_product_features(train, history))
    )
    (train_rows, mean), preprocessing = run_concurrently(
        spark,
        lambda: compute_training_mean(train),
        lambda: fit_preprocessing(train, training, products),
    )
    preprocess = preprocessing.fitted.stages[0].transform
    feature_names = dict.fromkeys(
        slot.input for slot in get_feature_slots(preprocessing.fitted)
    )
    line_cols = [
        prepared_column(name) for name in feature_names if name in train.columns
    ]
    target_weight_exprs = [
        f"double({name}) AS {name}"
        for name in (TARGET, WEIGHT)
        if name in train.columns
    ]
    if products is not None:
        product_cols = [
            prepared_column(name) for name in feature_names if name not in train.columns
        ]
        train, line_cols = add_missing_columns(train, history), [*line_cols, "product"]
        products = preprocess(add_missing_columns(products, train)).select(
            "product", *product_cols
        )
    lines = preprocess(train).selectExpr("so_number", *line_cols, *target_weight_exprs)
    yield Trainer(train_rows, mean, preprocessing, lines, products)


def fit_tree_model(
    train: DataFrame,
    regressor: Estimator,
    training: TrainingSettings = TrainingSettings(),
    history: DataFrame | None = None,
) -> TreeModel:
    """Fit a single regressor together with its preprocessing."""
    with trainer(train, training, history) as model_trainer:
        return model_trainer.fit(regressor)


def _slot_value_sql(slot: FeatureSlot) -> str:
    column = prepared_column(slot.input)
    return column if slot.category is None else f"double({column} = {slot.category})"


def _supports_histogram_training(regressor: Estimator) -> bool:
    """Check for a tree or GBT without subsampling, early stopping or a minimum weight fraction."""
    if isinstance(regressor, GBTRegressor):
        is_supported = (
            regressor.getSubsamplingRate() == 1
            and regressor.getFeatureSubsetStrategy() == "all"
            and not regressor.isSet(regressor.validationIndicatorCol)
        )
    else:
        is_supported = isinstance(regressor, DecisionTreeRegressor)
    return is_supported and not regressor.getMinWeightFractionPerNode()
