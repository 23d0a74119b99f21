"""Test shard balance, slot contiguity, key skew handling and output files."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from fillrate.llm.sharding import RangeSplitConfig, assign_shards, write_shards
from tests.comparison import capture_executed_plans
from tests.llm.corpus import with_conflicting_columns

RECORD_SCHEMA = "id BIGINT, key STRING, bytes BIGINT"


def shard_records(records, num_shards, split_config=RangeSplitConfig()):
    return assign_shards(
        records, num_shards, col("bytes"), col("key"), col("id"), split_config
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_are_balanced_with_skewed_key(spark):
    records = spark.range(9000, numPartitions=4).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', string(id DIV 3)) AS key",
        "1 + id * id % 97 AS bytes",
    )
    rows = shard_records(records, 7).collect()
    assert sorted(row.id for row in rows) == list(range(9000))
    assert_contiguous_slots(rows)

    shard_sizes = Counter()
    shards_by_key = defaultdict(set)
    for row in rows:
        shard_sizes[row.shard] += row.bytes
        shards_by_key[row.key].add(row.shard)
    target_size = shard_sizes.total() / 7
    assert all(
        abs(shard_sizes[shard] - target_size)
        <= 2 * RangeSplitConfig.tolerance * target_size
        for shard in range(7)
    )
    assert len(shards_by_key["hot"]) >= 3
    assert sum(len(shards) - 1 for shards in shards_by_key.values()) <= 6
    assert set(shard_records(records.repartition(5, "bytes"), 7).collect()) == set(rows)


def test_edge_case_rows_are_assigned_slots_without_python_udfs(spark, build):
    edge_cases = [
        (None, None, None),
        (None, None, None),
        (1, "", 0),
        (2, "a", -5),
        (3, "b", 10**12),
    ]
    records = with_conflicting_columns(
        build.table(RECORD_SCHEMA, *edge_cases),
        "shard",
        "slot",
        "range_number",
        "place",
    )
    rows = []
    plans = capture_executed_plans(
        spark, lambda: rows.extend(shard_records(records, 24).collect())
    )
    assert Counter(row[:3] for row in rows) == Counter(edge_cases)
    assert all(
        0 <= row.shard < 24 and row.range_number == row.place == "extra" for row in rows
    )
    assert_contiguous_slots(rows)
    assert "Window" in plans and "Python" not in plans and "InArrow" not in plans


def test_empty_input_produces_empty_shards(build):
    assert shard_records(build.table(RECORD_SCHEMA), 3).collect() == []


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    records = spark.range(600).selectExpr("id", "string(id) AS key", "10 AS bytes")
    write_shards(
        shard_records(records, 3, RangeSplitConfig(max_range_rows=4)),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        part_files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for part_file in part_files
            for slot in pq.read_table(part_file)["slot"].to_pylist()
        ]
        assert slots == list(range(200))
