"""Identity resolution and ownership history from repeated contact exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by

from leadledger.cleaning.lineage import find_duplicate_rows, assign_duplicate_groups
from leadledger.cleaning.tables import parse_raw_rows
from leadledger.operators.checkpoints import materialize
from leadledger.operators.components import find_component_roots
from leadledger.operators.dedup import keep_last
from leadledger.operators.joins import left_join_lookup, with_group_aggregates
from leadledger.operators.reshape import union_all
from leadledger.operators.scans import lead, lag, running_sum, scan
from leadledger.schema import CONTACTS, POSITION_COLUMN


def contact_identity_clusters(raw_contacts: DataFrame) -> DataFrame:
    """Cluster contact ids that are transitively linked by rows differing only in id.

    The cluster id is the id on its earliest row. Graph nodes are duplicate groups, connected by
    shared ids. Few ids belong to several groups, so the graph is far smaller than the table, and
    even a very large duplicate group is a single node.
    """
    duplicates = find_duplicate_rows(
        assign_duplicate_groups(raw_contacts, CONTACTS).filter("id IS NOT NULL")
    )
    ids = materialize(
        parse_raw_rows(raw_contacts, CONTACTS)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min(POSITION_COLUMN).alias(POSITION_COLUMN))
        .join(_find_connected_components(duplicates), "id", "left")
    )
    cluster_aggs = {
        "cluster_id": min_by("id", POSITION_COLUMN),
        "cluster_size": count("*"),
    }
    clustered = with_group_aggregates(
        ids.filter("component IS NOT NULL"), ["component"], cluster_aggs
    )
    singletons = ids.filter("component IS NULL").selectExpr(
        "id", "id AS cluster_id", "1L AS cluster_size"
    )
    return union_all([singletons, clustered.select(*singletons.columns)])


def contact_owner_history(raw_contacts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per contact and continuous ownership period.

    Each version ends when the next begins; the current one has a null ``valid_to``. For tied
    modification times, the last exported record is kept. Records without an id or a modification
    time are excluded.
    """
    records = (
        parse_raw_rows(raw_contacts, CONTACTS)
        .selectExpr(
            "id", "modified_time AS valid_from", POSITION_COLUMN, "contact_owner_name"
        )
        .dropna(subset=["id", "valid_from"])
    )
    snapshots = keep_last(records, ["id", "valid_from"], [POSITION_COLUMN]).drop(
        POSITION_COLUMN
    )
    previous_owner = lag("contact_owner_name", "valid_from")
    owner_changes = (
        scan(snapshots, ["id"], ["valid_from"], {"before": previous_owner})
        .filter("before IS DISTINCT FROM contact_owner_name")
        .drop("before")
    )
    scd_columns = {
        "version": running_sum(lit(1)),
        "valid_to": lead("valid_from", "valid_from"),
    }
    return scan(owner_changes, ["id"], ["valid_from"], scd_columns).select(
        "id", col("version").cast("int"), "contact_owner_name", "valid_from", "valid_to"
    )


def _find_connected_components(duplicates: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each id that belongs to a duplicate group."""
    memberships = with_group_aggregates(
        duplicates.selectExpr("id", "kept_row_pos AS node").distinct(),
        ["id"],
        {"home": F.min("node")},
    )
    roots = find_component_roots(memberships, "node", "home")
    ids_with_roots = left_join_lookup(
        memberships.filter("node = home").drop("home"), roots, "node"
    )
    return ids_with_roots.selectExpr("id", "coalesce(root, node) AS component")
