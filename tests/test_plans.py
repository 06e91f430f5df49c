"""Skew-handling plans return exact results and distribute a hot key across tasks."""

import random
import tracemalloc
from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, length

from restframe.plans import ordered
from restframe.plans.joins import lookup_join
from restframe.plans.lineage import materialize, pin_scope, get_checkpoint_dir
from restframe.plans.reduce import top_n_per_key
from restframe.plans.tasks import map_partitions, map_rows
from tests.models.common import group_rows
from tests.support.tables import collect_sorted


@pytest.fixture
def skewed(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(1)
    keys = rng.choices(["hot", None, "a", "z"], [6, 3, 1, 1], k=600) + [
        f"single{n}" for n in range(20)
    ]
    rows = [
        (key, at, rng.choice([None, *range(-5, 50)]))
        for key, at in zip(keys, rng.sample(range(9999), 620))
    ]
    return rows, spark.createDataFrame(rows, "key string, at int, value int")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_aggregates_carry_across_partitions(skewed):
    rows, df = skewed
    expected = []
    for group in group_rows(rows, lambda row: row[0], lambda row: -row[1]).values():
        for row, preceding in zip(
            group, accumulate(([row[2]] for row in group), initial=[])
        ):
            values = [value for value in preceding if value is not None]
            expected.append(
                (
                    row[1],
                    sum(values),
                    max(values, default=None),
                    min(values, default=None),
                )
            )
    aggregates = {
        "sum": ordered.total("value"),
        "max": ordered.highest("value"),
        "min": ordered.lowest("value"),
    }
    result = ordered.with_preceding_aggregates(df, ["key"], [desc("at")], **aggregates)
    assert collect_sorted(result, "at", *aggregates) == sorted(expected)
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_sorted(result, "spark_partition_id()", "sum")
    )
    assert max(partition_sizes.values()) < len(rows) / 5


def test_row_index_is_exact_and_splits_hot_key_across_partitions(spark, skewed):
    rows, df = skewed
    indexed_df = ordered.with_row_index(df, ["key"], ["at"])
    sorted_groups = group_rows(rows, lambda row: row[0], lambda row: row[1]).values()
    assert collect_sorted(indexed_df, "at", "position") == sorted(
        (row[1], n) for group in sorted_groups for n, row in enumerate(group)
    )
    assert (
        max(
            collect_sorted(
                spark.read.parquet(*indexed_df.inputFiles()).groupBy("_slice").count(),
                "count",
            )
        )
        < len(rows) / 5
    )
    assert collect_sorted(
        ordered.with_row_index(df, [], ["at"]), "position", "at"
    ) == list(enumerate(sorted(r[1] for r in rows)))


def test_lookup_join_uses_skew_join_between_aggregations(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 12).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "xxhash64(id) AS noise"
    )
    lookup_df = (
        spark.range(90_000)
        .groupBy(col("id").alias("key"))
        .agg(F.max("id").alias("value"))
    )
    result = (
        lookup_join(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.max("noise"), count("value").alias("n"))
        .where("n > 1")
    )
    assert [(row.key, row.n) for row in result.collect()] == [(0, 60_001)]
    assert "skew=true" in get_executed_plan(result)


def test_top_n_per_key_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 1000, Partial" in get_executed_plan(
        top_n_per_key(skewed[1], ["key"], [asc("at")], 1000)
    )


def test_map_rows_round_trip_preserves_values(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    schema = "n bigint, b binary, m map<string,array<string>>, s array<struct<flag:boolean, x:double>>"
    rows = [
        (2**62 + 1, b"\xff", {"k": ["é", None], "": None}, [(True, 0.5), None]),
        (None,) * 4,
        (0, b"", {}, [(None, None)]),
    ]
    df = spark.createDataFrame(rows, schema).coalesce(1)
    assert map_rows(df, lambda row: [row], schema).collect() == df.collect()


@pytest.mark.parametrize(
    "wrapped", ["body", "struct(body)", "array(body)", "map('k', body)"]
)
def test_map_partitions_bounds_peak_memory_for_wide_rows(spark, wrapped):
    def track_peak_memory(records):
        tracemalloc.start()
        try:
            for record in records:
                yield {
                    "echo": str(record["value"]),
                    "peak": tracemalloc.get_traced_memory()[1],
                }
        finally:
            tracemalloc.stop()

    bodies_df = spark.range(0, 4000, 1, 1).selectExpr(
        "id", "repeat('x', if(id < 1000, 50000, 1)) AS body"
    )
    input_df = bodies_df.selectExpr(f"if(id % 5 > 0, {wrapped}, NULL) AS value")
    result = map_partitions(input_df, track_peak_memory, "echo string, peak bigint")
    n_rows, n_bytes, peak_bytes = result.agg(
        count("*"), F.sum(length("echo")), F.max("peak")
    ).first()
    # Spark sends all rows in a single Arrow batch, which counts toward peak memory.
    batch_bytes = 800 * 50_000
    assert n_rows == 4000 and n_bytes > batch_bytes
    assert peak_bytes - batch_bytes < 8_000_000


def test_map_rows_preserves_nested_values_across_chunks(spark):
    df = spark.range(0, 300, 1, 1).selectExpr(
        "id",
        "repeat('é', if(id = 100, 1500000, 10000)) AS padding",
        "if(id % 7 > 0, array_repeat(struct(id, array(id, NULL) AS inner), int(id % 4)), NULL) AS listed",
        "map(string(id), array_repeat(id, int(id % 3)), 'none', NULL) AS mapped",
        "if(id < 250, NULL, map('k', id)) AS mostly_null",
        "array_repeat(map('k', id), int(id < 20)) AS mostly_empty",
    )
    assert (
        map_rows(df, lambda row: [row], df.schema.simpleString()).collect()
        == df.collect()
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_pin_scope_deletes_only_its_own_checkpoints(spark):
    unscoped_df = materialize(spark.range(3))
    with pin_scope(spark):
        scoped_files = materialize(unscoped_df).inputFiles()
    assert scoped_files and not any(
        Path(urlsplit(file).path).exists() for file in scoped_files
    )
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
