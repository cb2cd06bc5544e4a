"""Tests for incrementally merging deliveries into stored tables."""

import pytest
from pyarrow import csv
from pyspark.sql.functions import expr

from leadledger.cli import main
from leadledger.incremental import contacts, deals
from leadledger.operators.joins import build_key_prefilter
from leadledger.plans.definitions import load_definition
from leadledger.schema import CONTACTS, DEALS, MissingColumnsError
from leadledger.sources.table_store import DELETED_COLUMN, TableStore
from tests.samples import make_edge_case_exports
from tests.support import (
    assert_same_rows,
    make_cleaned_df,
    make_raw_df,
    make_raw_arrow,
    run_sql,
    stop_at_commit,
    table,
    collect_tuples,
    write_exports,
)

TABLES = {"current": ["key"], "log": []}


def commit(store, spark, label, *changes):
    changes_df = table(
        spark, f"key string, value int, {DELETED_COLUMN} boolean", changes
    )
    store.commit(label, current=changes_df, log=changes_df.select("key"))


@pytest.mark.parametrize(
    ("compaction", "kinds"),
    [
        ({}, "snapshot changes changes changes"),
        (
            {"compact_every": 1, "rewrite_share": 100},
            "snapshot changes cumulative cumulative",
        ),
        ({"compact_every": 1}, "snapshot changes snapshot changes"),
    ],
)
def test_store_applies_inserts_updates_and_deletes(spark, tmp_path, compaction, kinds):
    batches = {
        "first": [("a", 1, False), ("b", 1, False)],
        "2024-01-02 10:00 / ночь": [
            ("a", 2, False),
            ("b", None, True),
            ("c", 2, False),
        ],
        "nothing": [],
        "last": [("b", 4, False), ("c", None, True), ("never there", None, True)],
    }
    store = TableStore(spark, str(tmp_path), TABLES, **compaction)
    expected = {}
    for label, changes in batches.items():
        commit(store, spark, label, *changes)
        expected.update((key, value) for key, value, _ in changes)
        stored_rows = collect_tuples(
            TableStore(spark, str(tmp_path), TABLES).read("current")
        )
        assert sorted(stored_rows) == [
            (key, value) for key, value in sorted(expected.items()) if value
        ]
    reopened = TableStore(spark, str(tmp_path), TABLES)
    assert reopened.labels == list(batches)
    assert reopened.read("log").count() == 8
    markers = sorted((tmp_path / "commits").glob("0*"))
    assert [marker.name.split("-")[1] for marker in markers] == kinds.split()


def test_interrupted_commit_preserves_last_committed_state(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), TABLES)
    with pytest.raises(FileNotFoundError):
        store.read("current")
    commit(store, spark, "first", ("a", 1, False))
    with stop_at_commit("before"):
        commit(store, spark, "second", ("a", 2, False))
    reopened = TableStore(spark, str(tmp_path), TABLES)
    assert (collect_tuples(reopened.read("current")), reopened.read("log").count()) == (
        [("a", 1)],
        1,
    )
    commit(reopened, spark, "second", ("a", 2, False))
    assert (collect_tuples(reopened.read("current")), reopened.read("log").count()) == (
        [("a", 2)],
        2,
    )


def test_stale_writer_cannot_commit(spark, tmp_path):
    writer, stale_writer = (TableStore(spark, str(tmp_path), TABLES) for _ in range(2))
    commit(writer, spark, "first", ("a", 1, False))
    with pytest.raises(RuntimeError, match="Another writer"):
        commit(stale_writer, spark, "rival", ("b", 1, False))
    assert TableStore(spark, str(tmp_path), TABLES).labels == ["first"]


def test_incremental_merge_matches_batch_cleaning(spark, tmp_path):
    records = make_edge_case_exports()["deals"]
    store_dir = str(tmp_path / "store")
    deliveries = {
        "c": records[150:],
        "a": records[:100],
        "b": records[80:170] + records[160:170],
    }

    def merge(name):
        return deals.merge_deal_delivery(
            make_raw_df(spark, DEALS, deliveries[name]), name, store_dir
        )

    assert merge("c")
    with stop_at_commit("before"):
        merge("a")
    assert [merge("b"), merge("a"), merge("c")] == [True, True, False]
    assert deals.list_merged_deliveries(spark, store_dir) == ["c", "b", "a"]

    _, groups = run_sql(
        load_definition("deal_groups"), write_exports(tmp_path, deals=records)
    )
    expected = [
        (*row, copies) for *row, kept_pos, _, copies in groups if row[0] == kept_pos
    ]
    assert_same_rows(collect_tuples(deals.read_deals(spark, store_dir)), expected)


def test_merge_allows_new_columns_and_rejects_missing_required_columns(spark, tmp_path):
    def make_delivery(*positions):
        return make_raw_df(
            spark, DEALS, [{"row_pos": pos, "id": f"d{pos}"} for pos in positions]
        )

    deals.merge_deal_delivery(make_delivery(5), "plain", str(tmp_path))
    extra_column_df = make_delivery(1, 9).withColumn(
        "Promo.Code", expr("if(row_pos = 9, 'x', NULL)")
    )
    deals.merge_deal_delivery(extra_column_df, "wider", str(tmp_path))
    with pytest.raises(MissingColumnsError):
        deals.merge_deal_delivery(
            make_delivery(0).drop("stage"), "narrower", str(tmp_path)
        )
    stored_df = deals.read_deals(spark, str(tmp_path))
    assert sorted(collect_tuples(stored_df, "id", "copies", "`Promo.Code`")) == [
        ("d1", 2, None),
        ("d9", 1, "x"),
    ]


def test_contact_upsert_keeps_latest_record_regardless_of_delivery_order(
    spark, tmp_path
):
    records = make_edge_case_exports()["contacts"]
    store_dir = str(tmp_path / "store")
    deliveries = [
        ("c", records[150:]),
        ("a", records[:100]),
        ("c", []),
        ("b", records[60:170]),
    ]
    applied = [
        contacts.upsert_contact_delivery(
            make_raw_df(spark, CONTACTS, rows), name, store_dir
        )
        for name, rows in deliveries
    ]
    assert applied == [True, True, False, True]

    _, typed_rows = run_sql(
        load_definition("typed_contacts"), write_exports(tmp_path, contacts=records)
    )
    oldest_first = sorted(
        typed_rows, key=lambda row: (row[4] is not None, row[4], row[0])
    )
    latest_by_id = {
        id: (id, position, *rest) for position, id, *rest in oldest_first if id
    }
    assert_same_rows(
        collect_tuples(contacts.read_contacts(spark, store_dir)),
        list(latest_by_id.values()),
    )
    quarantined_rows = collect_tuples(
        contacts.read_quarantine(spark, store_dir).drop("reason")
    )
    assert_same_rows(quarantined_rows, [row for row in typed_rows if row[1] is None])


def run_csv_merge(tmp_path, entity, name, records):
    (tmp_path / name).mkdir(exist_ok=True)
    arrow_table = make_raw_arrow(entity, records).drop_columns("row_pos")
    csv.write_csv(arrow_table, tmp_path / name / f"{entity.table}.csv")
    assert (
        main(
            ["merge", entity.slug, name, str(tmp_path / name), str(tmp_path / "store")]
        )
        == 0
    )


def test_csv_deliveries_without_positions_are_numbered_consecutively(spark, tmp_path):
    records = [{"id": str(number), "notes": str(number % 6)} for number in range(7)]
    for name, rows in [("a", records[:3]), ("b", records[3:]), ("a", records[:3])]:
        run_csv_merge(tmp_path, DEALS, name, rows)
    stored_df = deals.read_deals(spark, str(tmp_path / "store")).drop("copies")
    assert_same_rows(
        collect_tuples(stored_df),
        collect_tuples(make_cleaned_df(spark, DEALS, records)),
    )


def test_quarantine_retains_contacts_without_id_across_csv_deliveries(spark, tmp_path):
    for owner in ("Ann", "Bob"):
        run_csv_merge(tmp_path, CONTACTS, owner, [{"contact_owner_name": owner}])
    quarantine_df = contacts.read_quarantine(spark, str(tmp_path / "store"))
    assert sorted(collect_tuples(quarantine_df, "row_pos", "contact_owner_name")) == [
        (1, "Ann"),
        (2, "Bob"),
    ]


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    prefilter = build_key_prefilter(spark.range(0, 100_000, 100), ["id"])
    candidate_ids = {row.id for row in prefilter(spark.range(100_000)).collect()}
    assert set(range(0, 100_000, 100)) <= candidate_ids and len(candidate_ids) < 1_010


def test_history_is_pruned_and_prefiltered_before_shuffle(
    spark, tmp_path, without_broadcasts
):
    store = TableStore(spark, str(tmp_path), TABLES)
    commit(store, spark, "first", *((key, 1, False) for key in "abcdef"))
    commit(store, spark, "second", ("b", 2, False), ("d", None, True))
    matched_df = store.matching(
        "current", table(spark, "key string", [("b",), ("d",), ("e",)])
    )
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    scan_fragments = [
        fragment for fragment in plan.split("Exchange hash") if "FileScan" in fragment
    ]
    for fragment in scan_fragments:
        assert (
            "BroadcastHashJoin" in fragment and "GreaterThanOrEqual(key,b)" in fragment
        )
    assert scan_fragments and sorted(collect_tuples(matched_df)) == [("b", 2), ("e", 1)]
