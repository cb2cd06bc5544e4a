"""Test DataFrame operators against brute-force references on the small- and large-table paths."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, spark_partition_id

from leadledger.operators import quantiles, ranking, scans
from leadledger.operators.checkpoints import materialize, get_checkpoint_dir
from leadledger.operators.components import find_component_roots
from leadledger.operators.dedup import drop_duplicates, keep_last
from leadledger.operators.joins import (
    build_contingency_grid,
    left_join_lookup,
    join_aggregates,
    with_group_aggregates,
)
from leadledger.operators.series import DAYS, MONTHS, fill_gaps
from leadledger.operators.timeline import asof_join_forward, sum_events_between
from tests.support import assert_same_rows, table, collect_tuples

# Two hot keys hold most rows and span several range partitions; the rest are too rare to be hot.
SKEWED_KEYS = ["hot"] * 24 + [None] * 12 + ["a", "b", "m", "z"]


def get_max_partition_share(df):
    sizes = Counter(
        partition
        for partition, *_ in collect_tuples(df.select(spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sum(sizes.values())


def test_scans_match_per_group_reference(spark, either_size):
    rng = random.Random(1)
    rows = [
        (rng.choice(SKEWED_KEYS), pos, rng.randint(-9, 9))
        for pos in rng.sample(range(5000), 400)
    ]
    groups = defaultdict(list)
    for key, pos, value in sorted(rows, key=lambda row: row[1]):
        groups[key].append((pos, value))
    expected = []
    for key, group_rows in groups.items():
        values = [value for _, value in group_rows]
        for i, (pos, value) in enumerate(group_rows):
            min_candidates = [-pos for pos, value in group_rows[: i + 1] if value == 9]
            lag_and_lead = [None, *values][i], [*values, None][i + 1]
            aggregates = (
                sum(values[: i + 1]),
                sum(values),
                min(min_candidates, default=None),
            )
            expected.append((key, pos, value, *aggregates, *lag_and_lead))

    result_df = scans.scan(
        table(spark, "key string, at int, value int", rows),
        ["key"],
        ["at"],
        {
            "so_far": scans.running_sum("value"),
            "total": scans.group_sum("value"),
            "least": scans.running_min(expr("if(value = 9, -at, NULL)")),
            "before": scans.lag("value", "at"),
            "after": scans.lead("value", "at"),
        },
    )
    assert_same_rows(collect_tuples(result_df), expected)


def test_scan_distributes_single_key_across_partitions(spark, as_if_large):
    df = spark.range(40_000).selectExpr("'only' AS key", "id")
    result_df = scans.scan(df, ["key"], ["id"], {"number": scans.running_sum(lit(1))})
    assert get_max_partition_share(result_df) < 0.25
    assert result_df.filter("number <> id + 1").isEmpty()


def test_operators_accept_empty_tables(spark):
    empty_df = table(spark, "key string, value int", [])
    assert ranking.with_position(empty_df, "value").isEmpty()
    assert with_group_aggregates(empty_df, ["key"], {"n": count("*")}).isEmpty()


def test_with_position_supports_mixed_sort_directions(spark, either_size):
    rng = random.Random(2)
    rows = [(f"n{n:03}", rng.choice([None, 1, 2, 3])) for n in range(300)]
    ranked_df = ranking.with_position(
        table(spark, "name string, n int", rows), desc("n"), "name"
    )
    expected = sorted(rows, key=lambda row: (-(row[1] or 0), row[0]))
    assert sorted(collect_tuples(ranked_df)) == [
        (pos, *row) for pos, row in enumerate(expected, start=1)
    ]


def test_group_aggregates_are_added_to_every_row(spark, either_size):
    rng = random.Random(3)
    rows = [(rng.choice(SKEWED_KEYS), n) for n in range(6000)]
    sizes = Counter(key for key, _ in rows)
    minimums = dict(reversed(rows))
    joined_df = with_group_aggregates(
        table(spark, "key string, n int", rows),
        ["key"],
        {"size": count("*"), "low": F.min("n")},
    )
    assert_same_rows(
        collect_tuples(joined_df),
        [(key, n, sizes[key], minimums[key]) for key, n in rows],
    )


def test_left_join_lookup_matches_left_join(spark, either_size):
    df = table(spark, "key string, n int", [(key, 0) for key in SKEWED_KEYS * 5])
    entries = [
        ("hot", 1, None),
        ("a", None, None),
        ("b", 2, "x"),
        (None, 3, "y"),
        ("q", 4, "z"),
    ]
    lookup_df = table(spark, "key string, x int, y string", entries)
    expected = collect_tuples(df.join(lookup_df, "key", "left"))
    assert_same_rows(collect_tuples(left_join_lookup(df, lookup_df, "key")), expected)


def test_group_aggregates_avoid_partition_skew_on_hot_key(
    spark, as_if_large, without_broadcasts
):
    df = spark.range(80_000, numPartitions=8).selectExpr("'only' AS key", "id")
    assert (
        get_max_partition_share(with_group_aggregates(df, ["key"], {"n": count("*")}))
        < 0.3
    )


def test_chained_group_aggregates_keep_size_estimate_bounded(spark, as_if_large):
    df = spark.range(20).selectExpr("id", "id DIV 5 AS key")
    for _ in range(6):
        df = with_group_aggregates(df, ["key"], {"n": count("*")}).drop("n")
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert estimated_bytes < 10**100


def test_asof_join_forward(spark, either_size):
    rng = random.Random(4)
    timestamps = [None, *range(40)]
    rows = [(n, rng.choice(SKEWED_KEYS), rng.choice(timestamps)) for n in range(300)]
    events = [
        (rng.choice(SKEWED_KEYS), rng.choice(timestamps[:30:4]), n) for n in range(60)
    ]

    def find_next_event(key, time):
        if key is None or time is None:
            return None, None
        candidates = [
            (ts, n) for k, ts, n in events if k == key and ts is not None and ts >= time
        ]
        return min(candidates, default=(None, None))

    joined_df = asof_join_forward(
        table(spark, "n int, key string, time int", rows),
        "time",
        table(spark, "key string, at int, event int", events),
        ["at", "event"],
        "key",
    )
    assert_same_rows(
        collect_tuples(joined_df),
        [(n, key, time, *find_next_event(key, time)) for n, key, time in rows],
    )


def test_sum_events_between(spark, either_size):
    rng = random.Random(5)
    starts = [rng.randrange(30) for _ in range(150)]
    rows = [
        (n, rng.choice(SKEWED_KEYS), s, rng.choice([None, s, s + 9]))
        for n, s in enumerate(starts)
    ]
    events = [
        (rng.choice(SKEWED_KEYS), rng.choice([None, *range(40)]), n) for n in range(200)
    ]

    def aggregate_interval(key, start, end):
        key_events = [
            (ts, size) for k, ts, size in events if key and k == key and ts is not None
        ]
        sizes = [
            size for ts, size in key_events if start <= ts and (end is None or ts < end)
        ]
        return len(sizes), sum(sizes)

    totals_df = sum_events_between(
        table(spark, "n int, key string, start int, end int", rows),
        col("start"),
        col("end"),
        table(spark, "key string, at int, size int", events),
        "at",
        "key",
        {"events": lit(1), "total": col("size")},
    )
    assert_same_rows(
        collect_tuples(totals_df),
        [(*row, *aggregate_interval(*row[1:])) for row in rows],
    )


def test_order_statistics_are_exact(spark, either_size):
    rng = random.Random(6)
    samples = {
        size: [rng.randint(-50, 400) for _ in range(size)] for size in (1, 2, 101, 600)
    }
    rows = [
        (size, value) for size, values in samples.items() for value in [*values, None]
    ]
    histogram_df = quantiles.histogram(
        table(spark, "size int, x bigint", rows), ["size"], "x"
    )

    probabilities = (0.0, 0.25, 0.99, 1.0)
    ranked_df = quantiles.rank_histogram(histogram_df, ["size"])
    quantiles_df = ranked_df.groupBy("size").agg(
        *map(quantiles.quantile, probabilities)
    )
    expected = [
        (size, *np.quantile(xs, probabilities).tolist()) for size, xs in samples.items()
    ]
    assert_same_rows(collect_tuples(quantiles_df), expected)

    def compute_summary_stats(xs):
        averages = (
            statistics.mean(xs),
            statistics.median(xs),
            min(statistics.multimode(xs)),
        )
        return *map(float, (*averages, max(xs) - min(xs))), (
            statistics.stdev(xs) if xs[1:] else None
        )

    expected = [(size, *compute_summary_stats(xs)) for size, xs in samples.items()]
    assert_same_rows(
        collect_tuples(quantiles.describe(histogram_df, ["size"])), expected
    )


def test_connected_components_on_long_randomly_ordered_chain(spark):
    nodes = random.Random(7).sample(range(1, 1000), 200)
    edges = [
        *zip(nodes, nodes[1:], strict=False),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    roots = dict(
        collect_tuples(
            find_component_roots(table(spark, "a int, b int", edges), "a", "b")
        )
    )
    assert roots == {node: min(nodes) for node in nodes if node != min(nodes)} | {
        2001: 2000
    }


def test_connected_components_on_star_graph(spark, as_if_large):
    edges = [(5000, leaf) for leaf in range(3000)]
    roots = dict(
        collect_tuples(
            find_component_roots(table(spark, "a int, b int", edges), "a", "b")
        )
    )
    assert roots == dict.fromkeys([*range(1, 3000), 5000], 0)


def test_drop_duplicates_keeps_earliest_row_even_with_null_id(spark):
    rows = [(3, "1", "x"), (1, None, "x"), (2, "9", None), (4, "2", None)]
    deduped_df = drop_duplicates(
        table(spark, "at int, id string, v string", rows), ["id"], ["at"]
    )
    assert sorted(collect_tuples(deduped_df)) == [(1, None, "x"), (2, "9", None)]


def test_drop_duplicates_requires_ordering_when_ignoring_ids(spark):
    with pytest.raises(ValueError, match="position"):
        drop_duplicates(spark.range(1), ["id"])


def test_keep_last_treats_null_as_oldest(spark):
    rows = [("a", None, 9), ("a", 1, 2), ("a", 1, 3), ("b", None, 4), ("b", None, 5)]
    latest_df = keep_last(
        table(spark, "key string, time int, at int", rows), ["key"], ["time", "at"]
    )
    assert sorted(collect_tuples(latest_df)) == [("a", 1, 3), ("b", None, 5)]


def test_join_aggregates_keeps_keys_from_both_sides(spark):
    left_df = table(spark, "key string, x int", [("a", 1), ("b", 2)])
    right_df = table(spark, "key string, y int", [("b", 3), ("c", 4)])
    joined_df = join_aggregates(left_df, right_df, ["key"])
    assert sorted(collect_tuples(joined_df)) == [("a", 1, 0), ("b", 2, 3), ("c", 0, 4)]


def test_contingency_grid_has_each_cell_once(spark):
    grid = build_contingency_grid(
        spark.range(100).toDF("row"), spark.range(3).toDF("column")
    )
    assert sorted(collect_tuples(grid)) == [
        (row, column) for row in range(100) for column in range(3)
    ]


def test_gaps_are_filled_per_key(spark):
    rows = [
        ("a", date(2023, 12, 1), 5),
        ("a", date(2024, 3, 1), 7),
        ("b", date(2024, 6, 1), 1),
    ]
    series = table(spark, "key string, period date, n int", rows)
    months = sorted(collect_tuples(fill_gaps(series, ["key"], "period", MONTHS)))
    counts = [(period.month, n) for _, period, n in months]
    assert counts == [(12, 5), (1, 0), (2, 0), (3, 7), (6, 1)]
    assert fill_gaps(series, ["key"], "period", DAYS).count() == 31 + 31 + 29 + 1 + 1


def test_materialized_rows_are_computed_once(spark):
    evaluations = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            evaluations.add(batch.num_rows)
            yield batch

    materialized_df = materialize(spark.range(10).mapInArrow(count_rows, "id bigint"))
    assert (
        materialized_df.count()
        == materialized_df.distinct().count()
        == evaluations.value
        == 10
    )


def make_fake_cluster_session(conf):
    """Return a stub SparkSession with a YARN master and the given config."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))
