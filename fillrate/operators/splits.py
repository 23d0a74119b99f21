"""Exact-size train/test splits that are independent of partitioning and physical row order.

Each split finds its boundary key with ``find_key_at_rank`` and derives ``is_test`` by comparing
against it, which avoids sorting or shuffling the input. The search scans a few columns several
times, so pass a materialized DataFrame rather than one that is expensive to recompute.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, conv, lit, md5, substring, unix_date

from fillrate.columns import TARGET
from fillrate.errors import InvalidDataError
from fillrate.functions.rates import clip_rate
from fillrate.settings import TrainingSettings
from fillrate.sources.schemas import ORDER_DATE
from fillrate.toolkit.quantiles import find_key_at_rank
from fillrate.toolkit.ranking import unique_column_name, with_position
from fillrate.toolkit.scratch import materialize

# Number of leading hex digits of a digest that fit in a long.
_KEY_DIGITS = 15


def compute_test_size(row_count: int, test_share: float) -> int:
    """Return the test set size: ``row_count * test_share``, rounded up."""
    return math.ceil(row_count * Fraction(str(test_share)))


def holdout_split(
    dataset: DataFrame,
    training: TrainingSettings = TrainingSettings(),
    store: bool = False,
) -> DataFrame:
    """Hold out the lines with the smallest MD5 digests of the seed and their ``so_number``.

    The split is deterministic, so training and diagnostics get the same test set. The target is
    clipped to [0, 1]. If ``store`` is set, the dataset is first materialized with its hash keys,
    so that neither the boundary search nor later reads recompute them.
    """
    if TARGET not in dataset.columns:
        raise InvalidDataError(f"The dataset has no target column {TARGET}.")
    digest = md5(concat(lit(f"{training.seed}:"), "so_number"))
    hash_key = conv(substring(digest, 1, _KEY_DIGITS), 16, 10).cast("long")
    key_col = unique_column_name(dataset, "holdout_key")
    if store:
        dataset = materialize(dataset.withColumn(key_col, hash_key))
        hash_key = col(key_col)
    boundary = find_key_at_rank(
        dataset,
        hash_key,
        lambda n: compute_test_size(n, training.test_share),
        range(16**_KEY_DIGITS),
    )
    if boundary is None:
        is_test = lit(False)
    elif boundary.rank == boundary.before + boundary.inside:
        is_test = hash_key <= boundary.low
    else:
        # The boundary falls between digests with the same prefix; break the tie on the full key.
        full_key = concat(digest, "so_number").alias("whole")
        tied_df = (
            dataset.where(hash_key == boundary.low).select(full_key).orderBy("whole")
        )
        is_test = (
            full_key
            <= tied_df.limit(boundary.rank - boundary.before)
            .agg(F.max("whole"))
            .first()[0]
        )
    return dataset.withColumns({TARGET: clip_rate(TARGET), "is_test": is_test}).drop(
        key_col
    )


def ordered_split(
    df: DataFrame, test_share: float = TrainingSettings.test_share
) -> DataFrame:
    """Hold out the last lines in ``row_no`` order."""
    boundary = find_key_at_rank(
        df, col("row_no"), lambda n: n - compute_test_size(n, test_share)
    )
    return df.withColumn(
        "is_test", lit(True) if boundary is None else col("row_no") > boundary.low
    )


def ordered_split_with_position(
    df: DataFrame, test_share: float = TrainingSettings.test_share
) -> DataFrame:
    """Split like ``ordered_split`` and add ``line_position``. This variant requires a sort."""
    numbered_df, row_count = with_position(df, ["row_no"], "line_position")
    train_size = row_count - compute_test_size(row_count, test_share)
    return numbered_df.withColumn("is_test", col("line_position") > train_size)


def time_split(
    dated_lines: DataFrame, test_share: float = TrainingSettings.test_share
) -> DataFrame:
    """Hold out the most recent whole days, using as few as needed to reach ``test_share``."""
    epoch_day = unix_date(ORDER_DATE)
    boundary = find_key_at_rank(
        dated_lines, epoch_day, lambda n: n - compute_test_size(n, test_share) + 1
    )
    return dated_lines.withColumn(
        "is_test", lit(False) if boundary is None else epoch_day >= boundary.low
    )
