"""Compare sketch estimates with exact counts. Generated tables exceed each sketch's capacity."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from leadledger.analytics import approximate
from leadledger.operators.checkpoints import materialize
from leadledger.plans import analytics, inputs
from tests.samples import make_edge_case_exports
from tests.support import collect_tuples, write_exports

_GENERATED_COLUMNS = (
    "CAST(pow(rand(1), 4) * 90000 - 5 AS bigint) AS duration_seconds",
    "CAST(randn(2) * 900 AS decimal(18,2)) AS initial_amount_paid",
    "CAST(if(rand(3) < 0.7, 0, id) AS decimal(18,2)) AS offer_total_amount",
    "id AS impressions",
    "7L AS clicks",
    "CAST(-id / 100 AS decimal(18,2)) AS spend",
    "if(rand(4) < 0.1, NULL, string(if(rand(5) < 0.5, id, floor(1 / rand(6))))) AS contact_id",
    "string(floor(pow(rand(7), 2) * 200)) AS campaign",
    "string(id) AS city_clean",
    "CAST(NULL AS string) AS lost_reason",
    "elt(int(rand(8) * 3) + 1, 'Ads', 'Organic', NULL) AS source",
    "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(rand(9) * 70)) AS created_time",
    "rand(10) < 0.2 AS is_paid",
    "string(id DIV 2) AS id",
)


@pytest.fixture(scope="module", params=["generated", "awkward"])
def tables(request, spark, tmp_path_factory):
    """Return the deals, calls and spend DataFrames."""
    if request.param == "generated":
        return [materialize(spark.range(120_000).selectExpr(*_GENERATED_COLUMNS))] * 3
    data_dir = write_exports(
        tmp_path_factory.mktemp("exports"), **make_edge_case_exports()
    )
    readers = (inputs.deals, inputs.calls, inputs.spend)
    return [materialize(read(spark, data_dir)) for read in readers]


def collect_non_null_values(tables, column_name):
    df = next(table for table in tables if column_name in table.columns)
    return df.select(column_name).toArrow().column(0).drop_null().to_pylist()


def assert_rank(values, value, quantile, error):
    values = np.array(values, dtype=float)
    assert value in values
    assert (values <= value).sum() >= (quantile - error) * len(values) - 1
    assert (values < value).sum() <= (quantile + error) * len(values) + 1


def test_call_segments_are_exact_given_approximate_cutoff(tables):
    durations = collect_non_null_values(tables, "duration_seconds")
    (row,) = approximate.approx_call_segments(tables[1]).collect()
    assert_rank(durations, row.p99_seconds, 0.99, error=0.001)
    normal_durations = [value for value in durations if 90 <= value <= row.p99_seconds]
    assert row.calls == len(durations)
    assert row.short_calls == sum(value < 90 for value in durations)
    assert row.long_calls == sum(value > row.p99_seconds for value in durations)
    assert row.normal_calls == len(normal_durations)
    assert row.avg_normal_seconds == pytest.approx(np.mean(normal_durations))


def test_quantiles_are_within_rank_error(tables):
    rows = sorted(collect_tuples(approximate.approx_numeric_quantiles(*tables)))
    values = {
        field: collect_non_null_values(tables, field)
        for field in {row[0] for row in rows}
    }
    assert (len(rows), len(values)) == (30, 6)
    for field, percentile, count, value in rows:
        assert count == len(values[field])
        assert_rank(values[field], value, percentile / 100, error=0.001)
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[1]))


def test_rollup_counts_distinct_ids_per_subtotal(tables):
    groups = defaultdict(list)
    deals_df = tables[0].select("source", "created_time", "id", "is_paid", "contact_id")
    for deal in deals_df.dropna(subset=["source", "created_time"]).collect():
        month = deal.created_time.date().replace(day=1)
        rollup_keys = (
            ("month", deal.source, month),
            ("source", deal.source, None),
            ("total", None, None),
        )
        for key in rollup_keys:
            groups[key].append(
                (deal.id, deal.id if deal.is_paid else None, deal.contact_id)
            )
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(approximate.approx_leads_rollup(tables[0]))
    }
    assert actual.keys() == groups.keys()
    for key, group_rows in groups.items():
        exact_counts = [
            len(set(column) - {None}) for column in zip(*group_rows, strict=True)
        ]
        assert actual[key][0] == len(group_rows)
        assert list(actual[key][1:]) == pytest.approx(exact_counts, rel=0.04)


def test_finds_all_frequent_values(tables):
    deals, calls, _ = tables
    actual = approximate.approx_frequent_values(calls, deals).collect()
    for field in ("contact_id", "campaign", "city_clean", "lost_reason"):
        counts = Counter(collect_non_null_values([calls, deals], field))
        total = counts.total()
        rows = [row for row in actual if row.field == field]
        assert {row.value for row in rows} >= {
            v for v, n in counts.items() if n > 0.005 * total
        }
        for row in rows:
            assert row.field_total == total
            assert counts[row.value] >= 0.003 * total
            assert abs(row.estimated_count - counts[row.value]) <= 0.001 * total


def test_empty_exports(spark, tmp_path):
    data_dir = write_exports(tmp_path)
    assert collect_tuples(analytics.approx_call_segments(spark, data_dir)) == [
        (0, 0, None, 0, 0, None)
    ]
    assert collect_tuples(analytics.approx_leads_rollup(spark, data_dir)) == [
        ("total", None, None, 0, 0, 0, 0)
    ]
    assert collect_tuples(analytics.approx_frequent_values(spark, data_dir)) == []
    quantiles = analytics.approx_numeric_quantiles(spark, data_dir)
    assert collect_tuples(quantiles, "value_count", "value") == [(0, None)] * 30
