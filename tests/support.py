"""Shared test data builders and assertions. All names and numbers in the tests are synthetic."""

import math
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadledger.cleaning.enrichment import enrich
from leadledger.cleaning.tables import clean
from leadledger.schema import DEALS, ENTITIES, POSITION_COLUMN
from leadledger.sources import folders


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_at_commit(when):
    """Inject and expect a failure just ``before`` or ``after`` the commit marker is written."""
    create_marker = folders.create_marker

    def inject_failure(spark, path):
        if when == "after":
            create_marker(spark, path)
        raise OSError("power cut")

    with mock.patch.object(folders, "create_marker", inject_failure):
        with pytest.raises(Exception, match="power cut"):
            yield


def table(spark, schema, rows):
    """Create a multi-partition DataFrame from tuples and a DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).repartition(3)


def make_raw_arrow(entity, records):
    """Build a raw Arrow table from dicts. ``row_pos`` defaults to the 1-based row number."""
    position_fields = [(POSITION_COLUMN, pa.int64())] if entity.identifiers else []
    schema = pa.schema(
        [*position_fields, *((name, pa.string()) for name in entity.columns)]
    )
    numbered_records = [
        {POSITION_COLUMN: number, **record}
        for number, record in enumerate(records, start=1)
    ]
    assert all(
        set(record) <= {POSITION_COLUMN, *entity.columns} for record in numbered_records
    )
    return pa.Table.from_pylist(numbered_records, schema)


def make_raw_df(spark, entity, records):
    return spark.createDataFrame(make_raw_arrow(entity, records)).repartition(3)


def make_cleaned_df(spark, entity, records):
    return clean(make_raw_df(spark, entity, records), entity)


def make_deals(spark, records):
    """Build enriched deals, with unique default ids and notes to prevent deduplication."""
    unique_records = [
        {"id": f"d{n}", "notes": f"note {n}", **record}
        for n, record in enumerate(records)
    ]
    return enrich(make_cleaned_df(spark, DEALS, unique_records))


def add_export_file(data_dir, entity, records, name="part"):
    """Add a Parquet file of raw records to the entity's table under ``data_dir``."""
    add_file(data_dir, entity.table, make_raw_arrow(entity, records), name)


def add_file(data_dir, table_name, arrow_table, name):
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / f"{name}.parquet")


def write_exports(data_dir, **records):
    """Write all four raw tables to ``data_dir``; omitted entities get empty tables."""
    for entity in ENTITIES:
        add_export_file(data_dir, entity, records.get(entity.slug, []))
    return str(data_dir)


def collect_tuples(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def count_broadcast_rows(df):
    """Execute a query and return the total row count across its broadcast exchanges."""

    def count_in_plan(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_in_plan(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_in_plan(node.plan())
        row_count = (
            node.metrics().apply("numOutputRows").value()
            if name == "BroadcastExchange"
            else 0
        )
        return row_count + sum(
            count_in_plan(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_in_plan(df._jdf.queryExecution().executedPlan())


@contextmanager
def stages_run(spark):
    """Yield a list populated on exit with metrics for each Spark stage completed in the block."""
    context = spark.sparkContext._jsc.sc()

    def get_completed_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        stages = (
            stages_newest_first.apply(n) for n in range(stages_newest_first.size())
        )
        return (stage for stage in stages if stage.status().name() == "COMPLETE")

    last_stage_id = next((stage.stageId() for stage in get_completed_stages()), -1)
    stage_metrics = []
    yield stage_metrics
    stage_metrics.extend(
        takewhile(lambda stage: stage.stageId() > last_stage_id, get_completed_stages())
    )


def collect_by_position(report):
    """Return report rows sorted by position, dropping that column after asserting it is 1..n."""
    rows = sorted(collect_tuples(report))
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    return [row[1:] for row in rows]


def run_sql(statement, data_dir):
    """Run SQL in DuckDB against the raw tables in ``data_dir``; return column names and rows."""
    connection = duckdb.connect()
    for entity in ENTITIES:
        path = Path(data_dir) / f"{entity.table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {entity.table} AS FROM read_parquet('{files}')"
        )
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
        return left == right and type(left) is type(right)

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
