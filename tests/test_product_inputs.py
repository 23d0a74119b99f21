"""Test that preprocessing product-level features once per product yields the same models."""

import pytest

from fillrate.columns import TARGET
from fillrate.models import trees
from fillrate.operators.datasets import WEIGHT
from fillrate.operators.splits import holdout_split
from fillrate.toolkit.joins import lookup_join
from tests.comparison import assert_same_rows, capture_executed_plans


def make_synthetic_lines(spark, num_lines):
    return spark.range(num_lines, numPartitions=2).selectExpr(
        "string(id) AS so_number",
        "if(id % 31 = 0, NULL, string(int(sqrt(id % 2500)))) AS product",
        "double(id % 9) AS size",
        f"(nvl(int(product), 70) / 70 + size / 9 + id % 13 / 13) / 3 AS {TARGET}",
        f"1 + id % 2 AS {WEIGHT}",
    )


def summarise_prepared_inputs(trainer):
    sql_transformer, *_, tree = trainer.fit(trees.decision_tree()).fitted.stages
    nodes = tree.toDebugString.partition("\n")[2]
    return sql_transformer.getStatement(), trainer.preprocessing.coverage, nodes


@pytest.mark.parametrize("count, known", [(12_000, 45), (300, 0)])
def test_separate_and_prejoined_history_yield_same_model(spark, count, known):
    lines_df = make_synthetic_lines(spark, count)
    history_df = spark.range(known).selectExpr(
        "string(id + 10) AS product",
        "if(id % 7 = 0, NULL, id * 1.5D) AS inv_cost_avg",
        "double(NULL) AS never",
        "if(id % 5 = 0, NULL, string(id % 4)) AS vendor",
    )
    with (
        trees.trainer(lines_df, history=history_df) as separate_trainer,
        trees.trainer(lookup_join(lines_df, history_df, "product")) as joined_trainer,
    ):
        assert summarise_prepared_inputs(separate_trainer) == summarise_prepared_inputs(
            joined_trainer
        )
        assert not any(
            name.startswith(("inv_", "vendor"))
            for name in separate_trainer.lines.columns
        )


def test_materialized_holdout_matches_lazy_split_without_rehashing(spark):
    lines_df = make_synthetic_lines(spark, 300)
    materialized_df = holdout_split(lines_df, store=True)
    assert "md5" not in capture_executed_plans(spark, materialized_df.collect)
    assert_same_rows(materialized_df.collect(), holdout_split(lines_df).collect())
