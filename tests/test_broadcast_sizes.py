"""Test that a DataFrame is broadcast only if its size, including nested values, is within the limit."""

import pytest
from pyspark.sql.functions import expr

from fillrate.toolkit.joins import broadcast_if_small

# Each expression produces a value of just over 1,000 bytes.
LARGE_VALUES = {
    "text": "repeat('é', 500)",
    "binary": "binary(repeat('x', 1000))",
    "numbers": "array_repeat(id, 125)",
    "nested arrays": "array(array(repeat('x', 1000), NULL), NULL)",
    "struct": "named_struct('odd.name', repeat('x', 1000), 'none', string(NULL))",
    "map": "map('key', array_repeat(id, 125))",
}


def has_broadcast_hint(df):
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("value", LARGE_VALUES.values(), ids=LARGE_VALUES)
def test_size_estimate_includes_all_column_types(spark, value):
    df = spark.range(2).select(
        "id", expr(f"if(id = 0, {value}, NULL)").alias("a `b`.c")
    )
    assert not has_broadcast_hint(broadcast_if_small(df, limit=1000))
    assert has_broadcast_hint(broadcast_if_small(df, limit=1200))
