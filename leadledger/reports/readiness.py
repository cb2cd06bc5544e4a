"""Determine which reports each accepted workbook supports, based on its headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, broadcast, col, when

from leadledger.operators.checkpoints import materialize
from leadledger.operators.reshape import create_literal_table
from leadledger.reports.catalog import CHARTS, REPORTS
from leadledger.reports.inputs import missing_field_effects
from leadledger.sources.workbooks import optional_fields

READY = "ready"


def report_readiness(sheets: DataFrame) -> DataFrame:
    """Return the ``effect`` on each dependent dataset, per usable file and optional field.

    The effect is ``ready`` if the file has the field; otherwise it describes analysing that file
    alone. The combined export is affected only when ``lacked_by_all`` is true.
    """
    effects = create_literal_table(
        sheets.sparkSession,
        "entity string, field string, dataset string, effect string",
        [
            (entity.name, field, report.__name__, effect)
            for report in (*REPORTS, *CHARTS)
            for entity, field, effect in missing_field_effects(report)
        ],
    )
    fields = materialize(optional_fields(sheets))
    field_summary = fields.groupBy("entity", "field").agg(
        bool_and("lacking").alias("lacked_by_all")
    )
    effect_lookup = broadcast(field_summary.join(effects, ["entity", "field"]))
    return fields.join(effect_lookup, ["entity", "field"]).select(
        "file_id",
        "entity",
        "field",
        "dataset",
        when(col("lacking"), col("effect")).otherwise(READY).alias("effect"),
        "records",
        "lacked_by_all",
    )
