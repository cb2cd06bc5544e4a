"""Completeness and descriptive statistics for the cleaned data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    get,
    json_object_keys,
    lit,
    posexplode,
    rtrim,
    when,
)

from leadledger.cleaning.enrichment import DERIVED_FROM
from leadledger.cleaning.layout import get_missing_columns
from leadledger.functions.numbers import percent, rounded
from leadledger.functions.quoting import quote_identifier
from leadledger.operators import quantiles
from leadledger.operators.checkpoints import materialize
from leadledger.operators.joins import scalar_aggregate
from leadledger.operators.ranking import number_few, with_position
from leadledger.operators.reshape import create_literal_table, union_all
from leadledger.reports.calls import is_in_band
from leadledger.reports.inputs import EFFECT_LEFT_OUT, requires_columns
from leadledger.reports.totals import StoredTotals
from leadledger.rules import CALL_BAND, CallBand
from leadledger.schema import (
    CALLS,
    DEALS,
    POSITION_COLUMN,
    SHEET_POSITION_COLUMNS,
    SPEND,
    Kind,
)
from leadledger.sources.records import OTHER_COLUMNS

_AUDIT_EXCLUDED_COLUMNS = {POSITION_COLUMN, *SHEET_POSITION_COLUMNS, *DERIVED_FROM} - {
    "is_paid",
    "lost_reason",
}

_AD_MEASURES = ("impressions", "clicks", "spend")
_PROFILED_FIELDS = (
    (DEALS, "initial_amount_paid"),
    (DEALS, "offer_total_amount"),
    (CALLS, "duration_seconds"),
    *((SPEND, measure) for measure in _AD_MEASURES),
)
_STATISTICS = ("mean", "median", "mode", "value_range", "std")


@requires_columns(deals=["is_paid"])
def field_completeness(deals: DataFrame) -> DataFrame:
    """Count filled and missing values per deal column, known or unknown, least complete first.

    Defaults applied by cleaning count as filled, except for "no lost reason". Combined workbooks
    store unknown columns in one JSON column; each that has any value is audited separately.
    """
    json_cols = (
        {OTHER_COLUMNS}
        if {OTHER_COLUMNS, *SHEET_POSITION_COLUMNS} <= set(deals.columns)
        else set()
    )
    fields = [
        name
        for name in deals.columns
        if name not in _AUDIT_EXCLUDED_COLUMNS | json_cols
    ]
    counts = expr(
        f"array({', '.join(f'count({quote_identifier(name)})' for name in fields)})"
    )
    filled_counts = (
        deals.agg(count("*").alias("rows"), counts.alias("counts"))
        .select("rows", posexplode("counts").alias("place", "filled"))
        .select(get(lit(fields), "place").alias("field"), "filled", "rows")
    )
    if json_cols:
        filled_counts = filled_counts.union(_other_column_completeness(deals, fields))
    audit = filled_counts.select(
        "field",
        "filled",
        expr("rows - filled AS missing"),
        rounded(percent("filled", "rows")).alias("fill_pct"),
    )
    # The schema bounds the field count, but unknown headers across workbooks are unbounded.
    return (with_position if json_cols else number_few)(audit, "filled", "field")


@requires_columns(
    deals=["initial_amount_paid", "offer_total_amount"],
    calls=["duration_seconds"],
    spend=_AD_MEASURES,
    if_lacking=dict.fromkeys(_AD_MEASURES, EFFECT_LEFT_OUT),
)
def numeric_stats(
    deals: DataFrame,
    calls: DataFrame,
    spend: DataFrame,
    band: CallBand = CALL_BAND,
    stored: StoredTotals | None = None,
) -> DataFrame:
    """Compute exact statistics for deal amounts, call durations within ``band`` and ad measures.

    Each table is scanned once to build a histogram shared by all statistics. Measures missing
    from the export are omitted.
    """
    tables = {DEALS: deals, CALLS: calls, SPEND: spend}
    available_fields = [
        pair
        for pair in _PROFILED_FIELDS
        if pair[1] not in get_missing_columns(tables[pair[0]])
    ]
    histograms = {
        entity: _value_counts(
            df,
            [
                field
                for field_entity, field in _PROFILED_FIELDS
                if field_entity == entity
            ],
        )
        for entity, df in tables.items()
    }
    if stored is not None:
        histograms[CALLS] = _as_value_counts(stored.calls, "duration_seconds")
    counts = materialize(union_all(histograms.values()))
    is_duration = col("field") == "duration_seconds"
    durations = quantiles.rank_histogram(counts.filter(is_duration), [])
    filtered_counts = counts.filter(~is_duration | is_in_band("value", durations, band))
    fields_df = create_literal_table(
        deals.sparkSession,
        "position int, table_name string, field string",
        [
            (position, entity.name, field)
            for position, (entity, field) in enumerate(available_fields, start=1)
        ],
    )
    statistics = quantiles.describe(filtered_counts, ["field"], fixed_keys=True)
    return fields_df.join(statistics, "field", "left").select(
        *fields_df.columns, *(rounded(name).alias(name) for name in _STATISTICS)
    )


def _other_column_completeness(deals: DataFrame, fields: list[str]) -> DataFrame:
    header = col("header")
    suffixed_header = when(
        rtrim(header, lit("_")).isin(fields), concat(header, lit("_"))
    )
    return (
        deals.select(explode(json_object_keys(OTHER_COLUMNS)).alias("header"))
        .groupBy(suffixed_header.otherwise(header).alias("field"))
        .count()
        .withColumn("rows", scalar_aggregate(deals, count("*")))
    )


def _value_counts(df: DataFrame, fields: list[str]) -> DataFrame:
    decimal_df = df.select(*(col(name).cast(Kind.MONEY.sql_type) for name in fields))
    return quantiles.histogram(
        decimal_df.unpivot([], fields, "field", "value"), ["field"], "value"
    )


def _as_value_counts(histogram: DataFrame, field: str) -> DataFrame:
    """Convert an integer field's histogram to the ``_value_counts`` schema."""
    decimal_value = col("value").cast(Kind.MONEY.sql_type)
    return histogram.select(
        lit(field).alias("field"), decimal_value, "frequency"
    ).dropna()
