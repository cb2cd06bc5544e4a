"""Test the standard reports on a 29-row dataset against hand-calculated results."""

from datetime import date

import pytest

from leadledger.cleaning.enrichment import enrich
from leadledger.operators.checkpoints import materialize
from leadledger.reports import calls as call_reports
from leadledger.reports import (
    conversion,
    geography,
    managers,
    marketing,
    overview,
    products,
    profiling,
)
from leadledger.rules import CallBand, DealRules
from leadledger.schema import CALLS, CONTACTS, DEALS, SPEND, MissingColumnsError
from tests.samples import WORKED_EXAMPLE
from tests.support import (
    make_cleaned_df,
    make_deals,
    collect_by_position,
    collect_tuples,
)


@pytest.fixture(scope="module")
def calls(spark):
    return materialize(make_cleaned_df(spark, CALLS, WORKED_EXAMPLE["calls"]))


@pytest.fixture(scope="module")
def contacts(spark):
    return materialize(make_cleaned_df(spark, CONTACTS, WORKED_EXAMPLE["contacts"]))


@pytest.fixture(scope="module")
def deals(spark):
    return materialize(enrich(make_cleaned_df(spark, DEALS, WORKED_EXAMPLE["deals"])))


@pytest.fixture(scope="module")
def spend(spark):
    return materialize(make_cleaned_df(spark, SPEND, WORKED_EXAMPLE["spend"]))


def ids(df):
    return " ".join(sorted(row.id for row in df.collect()))


def test_cleaning_retains_expected_rows(calls, contacts, deals, spend):
    assert ids(calls) == "1 2 3 5 6 7 8"
    assert ids(contacts) == "1 3 4 5 6"
    assert ids(deals) == "1 4 5 6 7 9"
    assert spend.count() == 4


def test_is_paid_with_default_and_strict_rules(deals):
    assert ids(deals.filter("is_paid")) == "1 4 5 7"
    strict_rules = DealRules(paid_stage_words=(), paid_above=9)
    assert ids(enrich(deals, strict_rules).filter("is_paid")) == "1 7"


def test_call_segments(calls):
    cutoff = pytest.approx(947.2)
    assert collect_by_position(call_reports.call_segments(calls)) == [
        ("all", None, None, 7, 100.0, None, None),
        ("short", None, 90.0, 2, 28.6, None, None),
        ("long", cutoff, None, 1, 14.3, None, None),
        ("normal", 90.0, cutoff, 4, 57.1, 105.0, 1.8),
    ]


def test_call_band_bounds_are_inclusive(calls):
    assert ids(call_reports.trim_call_outliers(calls)) == "3 5 6 7"
    assert ids(call_reports.trim_call_outliers(calls, CallBand(120, 1.0))) == "6 7 8"


def test_field_completeness_includes_extra_columns(deals):
    completeness = collect_by_position(
        profiling.field_completeness(deals.selectExpr("*", "id AS `Promo.Code`"))
    )
    assert len(completeness) == 20
    assert completeness[2:5] == [
        ("lost_reason", 1, 5, 16.67),
        ("months_of_study", 2, 4, 33.33),
        ("closing_date", 3, 3, 50.0),
    ]
    assert ("Promo.Code", 6, 0, 100.0) in completeness


def test_kpi_dashboard(deals, spend):
    values = [
        value
        for _, _, value, _ in collect_by_position(overview.kpi_dashboard(deals, spend))
    ]
    assert values == [1309, 400, 227.25, 6, 4, 66.67, 327.25, 100]


def test_duration_statistics_cover_normal_calls_only(deals, calls, spend, either_size):
    statistics = collect_by_position(profiling.numeric_stats(deals, calls, spend))
    assert statistics[2] == ("Calls", "duration_seconds", 105, 105, 90, 30, 17.32)


def test_manager_scorecard(contacts, deals, either_size):
    assert collect_by_position(managers.manager_scorecard(contacts, deals)) == [
        ("item", "Ann", 2, 1, 50, 40, 76.39, 36.39, 1000, 1000),
        ("item", "Bob", 1, 2, 200, 20, 0.69, -19.31, 9, 4.5),
        ("item", "undefined", 1, 0, 0, 20, 0, -20, 0, 0),
        ("item", "Unknown", 1, 0, 0, 20, 0, -20, 0, 0),
        ("total", None, 5, 3, 60, 100, 100, None, 1309, 436.33),
    ]


def test_mean_conversion_includes_managers_outside_top_k(deals):
    top_managers_df = managers.top_manager_conversion(deals, k=1)
    assert collect_by_position(top_managers_df) == [
        ("Ann", 1, 1, 100, 1000, pytest.approx(88.89))
    ]


def test_level_value_score(deals):
    assert collect_by_position(conversion.level_value_score(deals)) == [
        ("item", "B1", 2, 2, 100, 33.33, 333.3),
        ("item", "A2", 1, 1, 100, 16.67, 166.7),
        ("unknown", "undefined", 3, 1, 33.33, 50, 166.65),
        ("total", None, 6, 4, 66.67, 100, None),
    ]


def test_months_of_study_sort_numerically_with_nulls_last(deals):
    assert collect_by_position(conversion.conversion_by_months_of_study(deals)) == [
        (2, "2", 1, 1, 100),
        (10, "10", 1, 1, 100),
        (None, "Not specified", 4, 2, 50),
    ]


def test_lost_reasons(deals, either_size):
    assert collect_by_position(conversion.lost_reasons(deals)) == [
        ("Expensive", "Expensive", 1, 50),
        (None, "No reason given", 1, 50),
    ]


def test_sales_funnel(contacts, deals):
    assert collect_by_position(overview.sales_funnel(contacts, deals)) == [
        ("contacts", 5, 100, 100),
        ("deals", 6, 120, 120),
        ("paid", 4, 80, 66.67),
    ]


def test_romi_by_source(deals, spend, either_size):
    assert collect_by_position(marketing.romi_by_source(deals, spend)) == [
        ("item", "Ads", 1000, 250, 300),
        ("item", "Unknown", 0, 150, -100),
        ("item", "Organic", 9, 0, None),
        ("total", None, 1009, 400, 152.25),
    ]


def test_cac_excludes_sources_without_customers(deals, spend):
    assert collect_by_position(marketing.cac_by_source(deals, spend)) == [
        ("Ads", 250, 2, 125)
    ]


def test_geo_report_groups_unknown_locations_and_aggregates_other_cities(deals):
    trailing_rows = [
        ("unknown", "Unknown", 2, 1, 33.33, 0),
        ("unknown", "unknown", 1, 0, 33.33, 0),
        ("total", None, 6, 4, 66.67, 1309),
    ]
    berlin = ("item", "Berlin", 2, 2, 100, 1009)
    munich = (1, 1, 100, 300)
    assert collect_by_position(geography.geo_report(deals)) == [
        berlin,
        ("item", "Munich", *munich),
        *trailing_rows,
    ]
    assert collect_by_position(geography.geo_report(deals, k=1)) == [
        berlin,
        ("other", None, *munich),
        *trailing_rows,
    ]


def test_top_cities_can_rank_by_deals_and_exclude_unknown(spark):
    records = [
        {"city": "Rich", "initial_amount_paid": "5"},
        *[{"city": "Busy"}] * 2,
        {},
    ]
    deals = make_deals(spark, records)
    assert collect_by_position(geography.top_city_leads(deals)) == [
        ("Rich", 1),
        ("Busy", 2),
        ("Unknown", 1),
    ]
    ranked_df = geography.top_city_leads(deals, rank_by="deals", include_unknown=False)
    assert collect_by_position(ranked_df) == [("Busy", 2), ("Rich", 1)]


def test_product_unit_economics(deals, spend):
    assert collect_by_position(products.product_unit_economics(deals, spend)) == [
        ("item", "Web", 2, 3000, 500, 100, 400, 1000),
        ("item", "Design", 1, 1000, 300, 100, 200, 300),
        ("item", "Not Specified", 1, 0, 9, 100, -91, 9),
        ("total", None, 4, 1750, 327.25, 100, 227.25, 1309),
    ]


def test_monthly_deals_zero_fills_empty_months(deals):
    assert sorted(collect_tuples(overview.monthly_deals(deals))) == [
        (date(2024, 1, 31), 2),
        (date(2024, 2, 29), 0),
        (date(2024, 3, 31), 4),
    ]


def test_buyer_counts_differ_by_report_for_duplicate_and_null_ids(spark, spend):
    paid_records = [
        {"id": deal_id, "stage": "Paid", "source": "Ads"}
        for deal_id in ("1", "1", None)
    ]
    deals = make_deals(spark, paid_records)
    assert collect_by_position(overview.kpi_dashboard(deals, spend))[4][2] == 1
    assert products.product_unit_economics(deals, spend).first().buyers == 2
    assert marketing.cac_by_source(deals, spend).first().customers == 3


def test_report_raises_error_listing_missing_columns(spark):
    deals = enrich(make_cleaned_df(spark, DEALS, []).drop("language_level", "id"))
    with pytest.raises(MissingColumnsError) as exc_info:
        conversion.level_value_score(deals)
    assert exc_info.value.absent == {
        "level_value_score": ["deals.id", "deals.language_level"]
    }
