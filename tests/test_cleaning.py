from datetime import date, datetime
from decimal import Decimal

import pytest

from leadledger.cleaning.cities import city_variants
from leadledger.cleaning.identity import contact_identity_clusters
from leadledger.cleaning.layout import conform_to_schema
from leadledger.cleaning.tables import clean
from leadledger.cli import named_queries
from leadledger.plans.definitions import load_definition
from leadledger.plans.reports import merged_geo_report
from leadledger.schema import CONTACTS, DEALS, ENTITIES, SPEND, MissingColumnsError
from tests.samples import make_edge_case_exports
from tests.support import (
    assert_same_rows,
    make_cleaned_df,
    make_deals,
    collect_by_position,
    make_raw_df,
    run_sql,
    table,
    collect_tuples,
    write_exports,
)


def make_sheet(spark, headers, rows):
    schema = ", ".join(
        ["row_pos bigint", *(f"c{n} string" for n in range(len(headers)))]
    )
    numbered_rows = [(number, *row) for number, row in enumerate(rows, start=1)]
    return table(spark, schema, numbered_rows).toDF("row_pos", *headers)


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.slug)
def test_cleaning_is_idempotent_and_independent_of_partitioning(spark, entity):
    raw_df = make_raw_df(spark, entity, make_edge_case_exports()[entity.slug])
    cleaned_df = clean(raw_df, entity)
    assert_same_rows(
        collect_tuples(clean(cleaned_df, entity)), collect_tuples(cleaned_df)
    )
    assert_same_rows(
        collect_tuples(clean(raw_df.repartition(7), entity)), collect_tuples(cleaned_df)
    )
    assert_same_rows(
        collect_tuples(clean(raw_df, entity, narrow=True)), collect_tuples(cleaned_df)
    )


def test_trims_headers_and_keeps_first_duplicate_column(spark):
    headers = [
        "Modified Time\xa0",
        " Id",
        "Created Time",
        "\tContact Owner Name ",
        "Id ",
    ]
    raw_df = make_sheet(
        spark, headers, [("2.1.2024", "left", "1.1.2024", None, "right")]
    )
    assert collect_tuples(clean(raw_df, CONTACTS)) == [
        (1, "left", "Unknown", datetime(2024, 1, 1), datetime(2024, 1, 2))
    ]


def test_resolves_deal_header_aliases(spark):
    required_headers = [field.header for field in DEALS.fields if field.required]

    def get_conformed_row(*extra_headers):
        headers = [*required_headers, *extra_headers]
        return (
            conform_to_schema(make_sheet(spark, headers, [headers]), DEALS, ["row_pos"])
            .first()
            .asDict()
        )

    preferred_row = get_conformed_row("Created_Time", "Created By", "Deal Owner Name")
    assert (preferred_row["created_time"], preferred_row["deal_owner_name"]) == (
        "Created_Time",
        "Deal Owner Name",
    )
    assert set(preferred_row) - {"row_pos", *DEALS.columns} == {"Created By"}
    fallback_row = get_conformed_row("Created By")
    assert (fallback_row["created_time"], fallback_row["deal_owner_name"]) == (
        "Created Time",
        "Created By",
    )
    assert set(fallback_row) == {"row_pos", *DEALS.columns}


def test_extra_columns_are_preserved_and_used_for_deduplication(spark):
    headers = [
        "Id",
        "Contact Owner Name",
        "Created Time",
        "Modified Time",
        " Tel. `No` ",
        "ID",
    ]
    phones = [("1", "111"), ("2", "222"), ("3", "111"), ("4", "n/a"), ("5", None)]
    rows = [
        (contact_id, "Ann", "1.1.2024", "1.1.2024", phone, "x")
        for contact_id, phone in phones
    ]
    contacts = clean(make_sheet(spark, headers, rows), CONTACTS)
    assert contacts.columns[-2:] == ["Tel. `No`", "ID_"]
    assert {row[1]: row[-2] for row in collect_tuples(contacts)} == {
        "1": "111",
        "2": "222",
        "4": None,
    }


def test_error_lists_all_missing_required_columns(spark):
    with pytest.raises(MissingColumnsError) as exc_info:
        clean(
            make_raw_df(spark, DEALS, []).drop("row_pos", "stage", "city", "notes"),
            DEALS,
        )
    assert exc_info.value.absent == {
        "Deals": ["row_pos", "stage (Stage)", "city (City)"]
    }


def test_spend_metric_columns_are_optional(spark):
    raw_df = make_sheet(
        spark, ["Date", "Source", "Campaign"], [("1.1.2024", None, "c")] * 2
    )
    expected = (datetime(2024, 1, 1), "Unknown", "c", 0, 0, Decimal(0), None)
    assert collect_tuples(clean(raw_df.drop("row_pos"), SPEND)) == [expected]
    assert collect_tuples(clean(raw_df, SPEND)) == [(1, *expected)]


def test_casts_non_string_input_columns(spark):
    schema = "Date date, Source string, Campaign int, Clicks double, Spend double"
    raw_df = table(spark, schema, [(date(2024, 5, 6), "Ads", 7, 12.9, float("nan"))])
    assert collect_tuples(clean(raw_df, SPEND)) == [
        (datetime(2024, 5, 6), "Ads", "7", 0, 12, 0, None)
    ]


def test_drops_deals_with_inconsistent_timestamps(spark):
    timestamps = {
        "open": ("1.1.2024 9:00", None),
        "undated": (None, None),
        "closing unreadable": ("2.1.2024", "soon"),
        "same instant": ("3.1.2024", "3.1.2024"),
        "bare date is midnight": ("4.1.2024 9:00", "4.1.2024"),
        "never created": (None, "5.1.2024"),
    }
    records = [
        {"id": deal_id, "created_time": created, "closing_date": closed}
        for deal_id, (created, closed) in timestamps.items()
    ]
    valid_ids = {row.id for row in make_cleaned_df(spark, DEALS, records).collect()}
    assert valid_ids == {"open", "undated", "closing unreadable", "same instant"}


@pytest.mark.parametrize(
    "name",
    [
        "deal_rejects",
        "merged_id_map",
        "orphan_references",
        "contact_owner_history",
        "first_response_time",
        "conversion_by_call_effort",
        "deal_stage_transitions",
    ],
)
def test_splitting_hot_keys_does_not_change_results(spark, tmp_path, as_if_large, name):
    data_dir = write_exports(tmp_path, **make_edge_case_exports(seed=2))
    _, expected = run_sql(load_definition(name), data_dir)
    assert_same_rows(collect_tuples(named_queries()[name](spark, data_dir)), expected)


def test_identity_clusters_are_transitive_and_use_earliest_id(spark, either_size):
    rows = [("c", 9), ("a", 1), ("b", 1), ("b", 2), ("c", 2)]
    rows += [(None, 2), (None, 5), ("z", 5), ("z", 5)]
    records = [
        {"id": contact_id, "modified_time": f"{day}.1.2024"} for contact_id, day in rows
    ]
    clusters = contact_identity_clusters(make_raw_df(spark, CONTACTS, records))
    assert sorted(collect_tuples(clusters)) == [
        ("a", "c", 3),
        ("b", "c", 3),
        ("c", "c", 3),
        ("z", "z", 1),
    ]


def test_city_variants(spark):
    # The place names are fictional; some come from the sample exports.
    expected = {
        "Arvenbrück": ("Arvenbrück", "kept"),
        "ARVENBRÜCK": ("Arvenbrück", "spelling"),
        "Arvenbru\N{COMBINING DIAERESIS}ck": ("Arvenbrück", "spelling"),
        "Lindenweg 12,\nArvenbrück": ("Arvenbrück", "address"),
        "12345 Arvenbrück, Deutschland": ("Arvenbrück", "address"),
        "Arvnbrück": ("Arvenbrück", "typo"),
        "Arvennbrück": ("Arvenbrück", "typo"),
        "Avrenbrück": ("Arvenbrück", "typo"),
        "Neu-Arvenbrück": ("Neu-Arvenbrück", "kept"),
        "NeuArvenbrück": ("Neu-Arvenbrück", "spelling"),
        "Tarvenbrück": ("Tarvenbrück", "kept"),
        "Neu-Tarvenbrück": ("Neu-Tarvenbrück", "kept"),
        "Arvenbräck": ("Arvenbräck", "kept"),
        "Selmingen": ("Selmingen", "kept"),
        "Sellmingen": ("Sellmingen", "kept"),
        "Ulm": ("Ulm", "kept"),
        "Ulme": ("Ulme", "kept"),
        "UNKNOWN": ("Unknown", "unknown"),
        "?": ("Unknown", "unknown"),
    }
    city_counts = {
        "Arvenbrück": 20,
        "Neu-Arvenbrück": 9,
        "Selmingen": 4,
        "Sellmingen": 3,
        "Ulm": 9,
    }
    records = [
        {"city": city} for city in expected for _ in range(city_counts.get(city, 1))
    ]
    variants = city_variants(make_deals(spark, records)).collect()
    assert {row.city: (row.merged_city, row.rule) for row in variants} == expected
    assert sum(row.deals for row in variants) == len(records)


def test_resolves_typos_in_short_and_long_names_and_undelimited_addresses(spark):
    # The addresses and the long city name are fictional.
    long_name = "Ober" + "unterwiesen" * 6
    variants = {
        "Berlin": [
            "Berln",
            "Hauptstraße, Berlin",
            "Hauptstr. 5 Berlin",
            "Am See 3b 10115 Berlin",
        ],
        "Bad Tölz": ["Bad Tölz, Marktplatz 1", "Hinterhaus; bad tolz"],
        long_name: [long_name.replace("wiesen", "wisen", 1)],
        "Seeweg 4": [],
        "X": [],
    }
    expected = {
        entry: city for city, entries in variants.items() for entry in [city, *entries]
    }
    records = [{"city": city} for city in [*expected, *list(variants) * 5]]
    assert (
        dict(
            collect_tuples(
                city_variants(make_deals(spark, records)), "city", "merged_city"
            )
        )
        == expected
    )


def test_chained_typos_resolve_to_canonical_city(spark):
    city_counts = {"Morlandshafen": 12, "Morlandhafen": 3, "Morlandhafn": 1}
    records = [
        {"city": city} for city, count in city_counts.items() for _ in range(count)
    ]
    variants = city_variants(make_deals(spark, records)).collect()
    assert {row.merged_city for row in variants} == {"Morlandshafen"}


def test_merged_geo_report_aggregates_variants_by_canonical_city(spark, tmp_path):
    cities = ["morland"] * 3 + [
        "Morland",
        "Morlnd",
        "Hauptweg 1, Morland",
        "UNKNOWN",
        " ",
        None,
    ]
    deals = [
        {"id": str(n), "notes": str(n), "city": city, "initial_amount_paid": "10"}
        for n, city in enumerate(cities)
    ]
    assert collect_by_position(
        merged_geo_report(spark, write_exports(tmp_path, deals=deals))
    ) == [
        ("item", "Morland", 6, 6, 100, 60),
        ("unknown", "Unknown", 3, 3, 100, 30),
        ("total", None, 9, 9, 100, 90),
    ]
