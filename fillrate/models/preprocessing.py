"""MLlib pipeline stages that convert a dataset row into a tree model's feature vector.

The vector holds the numeric features first, then one one-hot indicator per category. Categories
with fewer rows than the minimum leaf size could never be split on, so they get no indicator.
MLlib's trees store each row as a dense array, so time and memory grow with the vector size; the
rarest categories beyond ``max_indicators`` are therefore also treated as unseen. A product without
an indicator is still represented by its stock and purchase features.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from fillrate.models.encoding import (
    count_categories,
    filled_category,
    impute_numeric_sql,
    compute_training_medians,
)
from fillrate.operators.datasets import LINE_COUNT, model_inputs
from fillrate.settings import TrainingSettings
from fillrate.toolkit.scratch import materialize, create_small_dataframe
from fillrate.toolkit.session import run_concurrently

FEATURES = "features"

# The stages write to new columns with these suffixes instead of overwriting their inputs, so the
# review rules can still detect missing history.
_PREPARED, _ONE_HOT = "__prepared", "__one_hot"


class FeatureSlot(NamedTuple):
    """A feature vector position: a numeric ``input``, or the indicator for a ``category`` index."""

    input: str
    category: int | None = None


class Preprocessing(NamedTuple):
    """The fitted stages and, per categorical feature, counts of encoded and unseen values."""

    fitted: PipelineModel
    coverage: dict[str, dict[str, int]]


def fit_preprocessing(
    train: DataFrame,
    training: TrainingSettings = TrainingSettings(),
    products: DataFrame | None = None,
) -> Preprocessing:
    """Fit imputation medians and category vocabularies, dropping all-null numeric features.

    If ``products`` (from ``build_product_features``) is given, its features follow the line-level
    features.
    """
    product_features = None if products is None else products.drop("product")
    medians, product_medians, (categories, coverage) = run_concurrently(
        train.sparkSession,
        lambda: compute_training_medians(train),
        lambda: (
            {}
            if product_features is None
            else compute_training_medians(product_features, LINE_COUNT)
        ),
        lambda: _select_categories(train, product_features, training),
    )
    medians |= product_medians
    expressions = {
        name: impute_numeric_sql(name, median) for name, median in medians.items()
    }
    expressions |= {
        name: _category_index_sql(name, vocabulary)
        for name, vocabulary in categories.items()
    }
    select_list = ", ".join(
        ["*", *(f"{sql} AS {prepared_column(n)}" for n, sql in expressions.items())]
    )
    stages = [SQLTransformer(statement=f"SELECT {select_list} FROM __THIS__")]

    one_hot_cols = [name + _ONE_HOT for name in categories]
    if categories:
        # The encoder drops each feature's last index, which represents all unseen values.
        unseen_indices = {
            prepared_column(name): len(vocabulary)
            for name, vocabulary in categories.items()
        }
        max_index_df = create_small_dataframe(
            train.sparkSession,
            [unseen_indices],
            ", ".join(f"{n} INT" for n in unseen_indices),
        )
        stages.append(
            OneHotEncoder(inputCols=list(unseen_indices), outputCols=one_hot_cols).fit(
                max_index_df
            )
        )
    assembler_cols = [*map(prepared_column, medians), *one_hot_cols]
    stages.append(VectorAssembler(inputCols=assembler_cols, outputCol=FEATURES))
    return Preprocessing(PipelineModel(stages), coverage)


def prepared_column(name: str) -> str:
    """Return the name of the column holding a feature's imputed value or category index."""
    return name + _PREPARED


def get_feature_slots(pipeline: PipelineModel) -> list[FeatureSlot]:
    """Return the slot for each position in a fitted pipeline's feature vector."""
    (assembler,) = (
        stage for stage in pipeline.stages if isinstance(stage, VectorAssembler)
    )
    numeric_cols = [
        name for name in assembler.getInputCols() if name.endswith(_PREPARED)
    ]
    return [FeatureSlot(name.removesuffix(_PREPARED)) for name in numeric_cols] + [
        FeatureSlot(name.removesuffix(_PREPARED), category_idx)
        for stage in pipeline.stages
        if isinstance(stage, OneHotEncoderModel)
        for name, size in zip(stage.getInputCols(), stage.categorySizes)
        for category_idx in range(size - 1)
    ]


def _select_categories(
    train: DataFrame, product_features: DataFrame | None, training: TrainingSettings
) -> tuple[dict[str, list[str]], dict[str, dict[str, int]]]:
    """Return, per feature, the sorted categories to one-hot encode and the coverage counts."""
    columns = model_inputs(train).categorical
    counts = count_categories(train, columns)
    if product_features is not None:
        product_cols = model_inputs(product_features).categorical
        product_counts = count_categories(product_features, product_cols, LINE_COUNT)
        counts = counts.union(
            product_counts.withColumn("feature_no", col("feature_no") + len(columns))
        )
        columns += product_cols
    counts = materialize(counts)
    most_frequent = counts.where(col("train_rows") >= training.min_leaf_lines).orderBy(
        desc("train_rows"), "feature_no", "category"
    )
    selected = sorted(most_frequent.limit(training.max_indicators).collect())
    totals = counts.groupBy("feature_no").agg(count("*"), F.sum("train_rows")).collect()

    categories, coverage = {}, {}
    for feature_no, num_categories, num_lines in sorted(totals):
        feature_rows = [row for row in selected if row.feature_no == feature_no]
        if feature_rows:
            categories[columns[feature_no]] = [row.category for row in feature_rows]
        coverage[columns[feature_no]] = {
            "indicators": len(feature_rows),
            "unseen_categories": num_categories - len(feature_rows),
            "unseen_lines": num_lines - sum(row.train_rows for row in feature_rows),
        }
    return categories, coverage


def _category_index_sql(column: str, vocabulary: list[str]) -> str:
    """Build SQL for a category's index in ``vocabulary``. Hex literals avoid the need for escaping.

    The ``IN`` set lookup lets unseen categories skip the linear array search.
    """
    literals = ", ".join(
        f"string(X'{category.encode().hex()}')" for category in vocabulary
    )
    value = filled_category(column)
    index_sql = f"array_position(array({literals}), {value}) - 1"
    return f"double(if({value} IN ({literals}), {index_sql}, {len(vocabulary)}))"
