"""Test models against brute-force references, synthetic patterns and held-out data."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from leadledger.models import (
    forecast,
    lifetime_value,
    manager_effect,
    scoring,
    segments,
)
from leadledger.operators.checkpoints import materialize
from leadledger.plans import inputs, models
from leadledger.plans.analytics import contact_profile
from leadledger.plans.cleaning import city_variant_merge
from tests.samples import make_edge_case_exports
from tests.support import (
    assert_same_rows,
    make_deals,
    table,
    collect_tuples,
    write_exports,
)

PROFILE_SCHEMA = (
    "contact_id string, calls bigint, talk_seconds bigint, deals bigint, revenue double"
)


@pytest.fixture(scope="module")
def given_deals(spark, large_dir):
    return materialize(inputs.deals(spark, large_dir).drop("notes"))


@pytest.mark.parametrize(
    "query",
    [
        models.lead_scoring,
        models.manager_effect_adjusted,
        models.contact_segments,
        models.lead_volume_forecast,
        models.student_lifetime_value,
        models.student_retention,
        city_variant_merge,
    ],
)
def test_empty_exports_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_exports(tmp_path)).collect() == []


def fit_reference_model(deals, iterations):
    assigned = deals.where("deal_owner_name IS NOT NULL").collect()
    rows = [
        (deal.deal_owner_name, (deal.source, deal.quality), deal.is_paid)
        for deal in assigned
    ]

    def update_factors(key_index, other_factors):
        paid, expected = Counter(), Counter()
        for row in rows:
            paid[row[key_index]] += row[2]
            expected[row[key_index]] += other_factors[row[1 - key_index]]
        factors = {
            key: paid[key] / total if total else 0.0 for key, total in expected.items()
        }
        return factors, paid, expected

    effects = {manager: 1.0 for manager, _, _ in rows}
    for _ in range(iterations):
        effects, paid, expected = update_factors(0, update_factors(1, effects)[0])
    deal_counts = Counter(manager for manager, _, _ in rows)
    return [
        (name, deal_counts[name], paid[name], expected[name], effects[name])
        for name in effects
    ]


@pytest.fixture(scope="module")
def awkward_deals(spark):
    never_paid = {
        "row_pos": -1,
        "deal_owner_name": "Dee",
        "source": "Fax",
        "stage": "New",
    }
    return materialize(
        make_deals(spark, [*make_edge_case_exports()["deals"], never_paid])
    )


def test_manager_effects_match_row_level_reference(awkward_deals):
    effects = manager_effect.manager_effect_adjusted(awkward_deals)
    assert_same_rows(collect_tuples(effects), fit_reference_model(awkward_deals, 10))


def test_manager_effects_match_reference_on_large_table_path(
    awkward_deals, as_if_large
):
    effects = manager_effect.manager_effect_adjusted(awkward_deals, iterations=2)
    assert_same_rows(collect_tuples(effects), fit_reference_model(awkward_deals, 2))


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_scores_are_calibrated_and_beat_quality_baseline_on_test_split(
    given_deals, tmp_path
):
    scored_df = scoring.lead_scoring(given_deals, str(tmp_path / "model"))
    features_df = given_deals.select("row_pos", "created_time", *scoring.FEATURES)
    leads = scored_df.join(features_df, "row_pos").fillna("").toPandas()
    day = leads.created_time.dt.normalize()
    assert len(leads) == given_deals.count()
    assert ((leads.split == "test") == ((day.max() - day).dt.days < 90)).all()

    train = leads[leads.split == "train"]
    test = leads[leads.split == "test"]
    baseline_scores = test.quality.map(train.groupby("quality").is_paid.mean())
    assert leads.score.between(0, 1).all()
    assert leads.groupby(list(scoring.FEATURES)).score.nunique().max() == 1
    assert train.score.mean() == pytest.approx(train.is_paid.mean(), abs=0.002)
    assert compute_roc_auc(test.score, test.is_paid) > compute_roc_auc(
        baseline_scores, test.is_paid
    )


def test_saved_model_scores_new_deals_with_unseen_and_null_values(spark, tmp_path):
    history = [
        {"quality": "A", "stage": "Paid"},
        {"quality": "E", "stage": "Lost"},
    ] * 30
    assert scoring.train(make_deals(spark, history), str(tmp_path))
    unseen = {"quality": "Z", "source": "Fax"}
    new_deals = make_deals(spark, [{"quality": "A"}, {"quality": "E"}, unseen, {}])
    scores = dict(
        collect_tuples(scoring.score(new_deals, str(tmp_path)), "quality", "score")
    )
    assert 0 < scores["E"] < scores["Z"] < scores["A"] < 1
    assert scores[None] == pytest.approx(0.5, abs=0.01)


@pytest.mark.parametrize(("stage", "share"), [("Paid", 1), ("Lost", 0)])
def test_held_out_deals_do_not_leak_into_training(spark, tmp_path, stage, share):
    train_rows = [{"created_time": "1.1.2024", "stage": stage}, {"stage": stage}]
    test_rows = [
        {"created_time": "1.12.2024", "stage": outcome} for outcome in ("Paid", "Lost")
    ] * 5
    scored_df = scoring.lead_scoring(
        make_deals(spark, train_rows + test_rows), str(tmp_path)
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [share] * 12, abs=0.01
    )


def test_segments_are_compact_converged_and_independent_of_partitioning(
    spark, medium_dir
):
    profiles = materialize(contact_profile(spark, medium_dir))
    segments_df = segments.contact_segments(profiles)
    assert_same_rows(
        collect_tuples(segments.contact_segments(profiles.repartition(5))),
        collect_tuples(segments_df),
    )

    contacts = segments_df.join(profiles, "contact_id").toPandas()
    log_features = np.log1p(
        contacts[["calls", "talk_seconds", "deals", "revenue"]].clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(contacts.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), contacts.segment - 1]
    assert contacts.segment.value_counts().index.tolist() == [1, 2, 3, 4, 5]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.99
    assert assigned_sq_distances.sum() <= 0.35 * (points.to_numpy() ** 2).sum()


def test_fewer_than_five_distinct_profiles_each_get_a_segment(spark):
    rows = [
        ("d", 1, 0, 1, 0.0),
        ("c", 1, -5, 1, -9.0),
        ("b", 2, 0, 1, 0.0),
        ("a", 3, 0, 1, 0.0),
    ]
    segments_df = segments.contact_segments(table(spark, PROFILE_SCHEMA, rows))
    assert dict(collect_tuples(segments_df)) == {"c": 1, "d": 1, "a": 2, "b": 3}


def test_near_identical_contacts_still_produce_five_segments(spark):
    rows = [(f"near {n}", 1, 100_000 + n, 1, 0.0) for n in range(8)] + [
        ("far", 1, 0, 1, 0.0)
    ]
    assignments = dict(
        collect_tuples(segments.contact_segments(table(spark, PROFILE_SCHEMA, rows)))
    )
    assert set(assignments.values()) == {1, 2, 3, 4, 5}
    assert Counter(assignments.values())[assignments["far"]] == 1


def test_backtest_beats_seasonal_naive_baseline(given_deals):
    rows = forecast.lead_volume_forecast(given_deals).collect()
    dated_leads = collect_tuples(given_deals.select("source", "created_time").dropna())
    counts = Counter((source, time.date()) for source, time in dated_leads)
    latest = max(day for _, day in counts)
    assert sorted((row.source, (row.day - latest).days, row.phase) for row in rows) == [
        (source, day_offset, "future" if day_offset > 0 else "backtest")
        for source in sorted({source for source, _ in counts})
        for day_offset in range(-27, 29)
    ]
    assert all(0 <= row.forecast < np.inf for row in rows)
    assert all(
        row.actual == (counts[row[:2]] if row.day <= latest else None) for row in rows
    )

    def predict_seasonal_naive(row):
        weeks_back = ((row.day - latest).days + 27) // 7 + 1
        return counts[row.source, row.day - timedelta(weeks=weeks_back)]

    backtest = [row for row in rows if row.phase == "backtest"]
    error = sum(abs(row.forecast - row.actual) for row in backtest)
    assert error < sum(
        abs(predict_seasonal_naive(row) - row.actual) for row in backtest
    )


def test_forecast_learns_weekly_seasonality_without_backtest_leakage(spark):
    mondays = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(20)]
    steady_leads = [
        {"source": "Steady", "created_time": str(day)}
        for day in mondays
        for _ in range(30)
    ]
    new_leads = [
        {"source": "New", "created_time": str(mondays[-1] - timedelta(days=27))}
    ] * 9
    rows = forecast.lead_volume_forecast(
        make_deals(spark, [*steady_leads, *new_leads, {}])
    ).collect()
    for row in rows:
        if row.source == "Steady":
            assert row.forecast == pytest.approx(
                30 if row.day.weekday() == 0 else 0, abs=1
            )
        else:
            assert (row.forecast == 0) == (row.phase == "backtest")


def test_retention_and_lifetime_value_account_for_dropouts(spark):
    def make_student(id, months, started="1.1.2023", **overrides):
        course = {
            "course_duration": "2",
            "offer_total_amount": "1100",
            "initial_amount_paid": "100",
        }
        return {
            "id": id,
            "months_of_study": months,
            "created_time": started,
            **course,
            **overrides,
        }

    records = [
        make_student("finished", "1"),
        make_student("finished", "2"),
        make_student("overstayed", "9"),
        make_student("left early", "1"),
        make_student("cancelled", "0", "1.6.2024", stage="Lost"),
        make_student("halfway", "1", "1.5.2024"),
        make_student("no records", None, offer_total_amount=None, course_duration=None),
        make_student("paid in full", "0", "1.6.2024", initial_amount_paid="1100"),
        make_student("one-off", None, product="Coaching", course_duration=None),
        make_student("demo", "0", initial_amount_paid="9"),
        make_student("refunded", "0"),
        make_student("refunded", "0", initial_amount_paid="-100"),
    ]
    # 1 of 5 at-risk students dropped out in the first month, and 1 of 3 in the second.
    overall_hazard = 2 / (8 + 1)
    retention_m1, retention_m2 = (
        1 - (1 + 10 * overall_hazard) / (at_risk + 10) for at_risk in (5, 3)
    )
    initial_ltv = round(100 + 500 * (retention_m1 + retention_m1 * retention_m2), 2)
    deals = make_deals(spark, records)
    assert_same_rows(
        collect_tuples(lifetime_value.student_retention(deals)),
        [
            (2, 1, 4, 1, (1 - retention_m1) * 100, retention_m1 * 100),
            (2, 2, 2, 1, (1 - retention_m2) * 100, retention_m1 * retention_m2 * 100),
        ],
    )
    ltv_df = lifetime_value.student_lifetime_value(deals)
    assert sorted(
        collect_tuples(ltv_df, "id", "status", "earned", "lifetime_value")
    ) == [
        ("cancelled", "dropped_out", 100, 100),
        ("finished", "completed", 1100, 1100),
        ("halfway", "studying", 600, round(600 + 500 * retention_m2, 2)),
        ("left early", "dropped_out", 600, 600),
        ("no records", "untracked", 100, initial_ltv),
        ("one-off", "no_schedule", 100, 100),
        ("overstayed", "completed", 1100, 1100),
        ("paid in full", "studying", 1100, 1100),
    ]


def make_enrolled_deal(id, duration, months, created="1.6.2024"):
    course = {
        "course_duration": duration,
        "months_of_study": months,
        "created_time": created,
    }
    return {
        "id": id,
        "offer_total_amount": "1310",
        "initial_amount_paid": "100",
        **course,
    }


def test_durations_are_preserved_or_imputed_and_outlier_date_has_no_effect(spark):
    records = [
        *(make_enrolled_deal(f"short {n}", "6", "6") for n in range(3)),
        *(make_enrolled_deal(f"long {n}", "11", "11") for n in range(2)),
        make_enrolled_deal("decade", "121", "10"),
        make_enrolled_deal("endless", "1e14", "0"),
        make_enrolled_deal("early gap", None, "2"),
        make_enrolled_deal("late gap", None, "10"),
        make_enrolled_deal("mistyped year", "6", "1", "1.6.2042"),
    ]
    ltv_df = lifetime_value.student_lifetime_value(make_deals(spark, records))
    unfinished_df = ltv_df.where("status <> 'completed'")
    assert sorted(
        collect_tuples(unfinished_df, "id", "status", "course_months", "lifetime_value")
    ) == [
        ("decade", "studying", 121, 1310),
        ("early gap", "studying", 6, 1310),
        ("endless", "studying", 10**14, 1310),
        ("late gap", "studying", 11, 1310),
        ("mistyped year", "studying", 6, 1310),
    ]


def test_student_status_uses_as_of_date(spark):
    deals = make_deals(spark, [make_enrolled_deal("silent since summer", "11", "1")])
    ltv_df = lifetime_value.student_lifetime_value(deals, as_of=date(2024, 12, 1))
    assert collect_tuples(ltv_df, "status", "lifetime_value") == [("dropped_out", 210)]
