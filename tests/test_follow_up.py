"""Tests for response times, neglected deals and arrears, using hand-computed synthetic cases."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from leadledger.analytics import response
from leadledger.analytics.arrears import instalment_arrears
from leadledger.plans import analytics
from leadledger.schema import CALLS, PAYMENTS, VISITS
from tests.support import (
    add_file,
    make_cleaned_df,
    make_deals,
    make_raw_arrow,
    table,
    collect_tuples,
    write_exports,
)


def make_leads_and_calls(spark, leads):
    """Build deals and calls DataFrames from ``(response minutes, deal fields)`` pairs.

    Deals are created at 9:00. A response time of ``None`` means the lead was never called.
    """
    created_time = datetime(2024, 1, 1, 9)
    deals = [
        {"contact_id": str(contact_id), "created_time": str(created_time), **fields}
        for contact_id, (_, fields) in enumerate(leads)
    ]
    calls = [
        {
            "contact_id": str(contact_id),
            "call_start_time": str(created_time + timedelta(minutes=minutes)),
        }
        for contact_id, (minutes, _) in enumerate(leads)
        if minutes is not None
    ]
    return make_deals(spark, deals), make_cleaned_df(spark, CALLS, calls)


def test_revenue_potential_compares_late_deals_with_peers_within_sla(spark):
    def make_lead(minutes, source, quality, amount):
        return minutes, {
            "source": source,
            "quality": quality,
            "initial_amount_paid": str(amount),
        }

    leads = [
        # Quality A leads within the SLA convert at 50% and average 300 in revenue, so the three late
        # leads have an expected 1.5 conversions and 900 in revenue. The actuals are 1 and 200.
        *(make_lead(10, "Ads", "A", 600), make_lead(60, "Ads", "A", 0)),
        *(
            make_lead(61, "Ads", "A", 200),
            make_lead(90, "Ads", "A", 0),
            make_lead(95, "Ads", "A", 0),
        ),
        *(make_lead(99, "Ads", "B", 0), make_lead(None, "Ads", "A", 0)),
        *(make_lead(5, "Fair", None, 0), make_lead(70, "Fair", None, 50)),
        *(make_lead(6, "Prompt", "A", 10), make_lead(80, None, "A", 0)),
    ]
    potential_df = response.sla_revenue_potential(*make_leads_and_calls(spark, leads))
    assert sorted(collect_tuples(potential_df)) == [
        ("Ads", 4, 3, 0.5, 700),
        ("Fair", 1, 1, -1, -50),
    ]


def test_response_times_per_manager(spark):
    delays = {"Ann": [10, 20, 60, 110, None], "Bob": [None], None: [1]}
    leads = [
        (minutes, {"deal_owner_name": owner})
        for owner in delays
        for minutes in delays[owner]
    ]
    times_df = response.manager_response_times(*make_leads_and_calls(spark, leads))
    # The 90th percentile is interpolated as 60 + 0.7 * (110 - 60) = 95 minutes.
    assert sorted(
        collect_tuples(
            times_df.selectExpr("* EXCEPT (p90_seconds)", "round(p90_seconds)")
        )
    ) == [
        ("Ann", 5, 1, 3, 60, 40 * 60, 95 * 60),
        ("Bob", 1, 1, 0, 0, None, None),
    ]


def test_neglected_deals_as_of_date_ignores_outliers(spark):
    def make_deal(deal_id, created_time, **fields):
        return {
            "id": deal_id,
            "contact_id": deal_id,
            "created_time": created_time,
            **fields,
        }

    deals_df = make_deals(
        spark,
        [
            *(
                make_deal("never called", "1.3.2024"),
                make_deal("called once", "1.2.2024"),
            ),
            *(
                make_deal("called lately", "1.2.2024"),
                make_deal("just two weeks", "17.3.2024"),
            ),
            *(
                make_deal("won since", "1.1.2024"),
                make_deal("won since", "1.1.2024", stage="Paid"),
            ),
            *(make_deal("new", "31.3.2024"), make_deal("also new", "31.3.2024 12:00")),
            make_deal("mistyped year", "31.3.2042"),
        ],
    )
    last_calls = {"called once": "16.3.2024 23:00", "called lately": "30.3.2024"}
    calls_df = make_cleaned_df(
        spark,
        CALLS,
        [
            {"contact_id": contact_id, "call_start_time": ts}
            for contact_id, ts in last_calls.items()
        ],
    )

    def get_idle_days(**options):
        return dict(
            collect_tuples(
                response.neglected_deals(deals_df, calls_df, **options),
                "id",
                "idle_days",
            )
        )

    assert get_idle_days() == {"never called": 30, "called once": 15}
    assert get_idle_days(as_of=date(2024, 3, 20)) == {"never called": 19}


def test_instalments_are_settled_oldest_first_and_reopened_by_reversal(spark, tmp_path):
    course = {
        "initial_amount_paid": "100",
        "offer_total_amount": "200",
        "course_duration": "4",
    }
    deals = [
        {"id": "s", **course},
        {"id": "demo", **course, "initial_amount_paid": "9"},
    ]
    payments = [
        ("a", "25.1.2024", "33.33"),
        ("a", "2024-01-25", "33.330"),
        ("b", "1.3.2024", "40"),
    ]
    payments += [
        ("c", "5.3.2024", "-40"),
        ("d", "11.3.2024", "43.33"),
        ("e", "soon", "99"),
    ]
    visits = [
        (deal_id, ts)
        for deal_id in ("s", "demo")
        for ts in ("1.1.2024 18:00", "10.5.2024")
    ]
    payment_records = [
        dict(id=id, deal_id="s", payment_time=ts, amount=amount)
        for id, ts, amount in payments
    ]
    visit_records = [
        {"deal_id": deal_id, "visit_time": ts}
        for deal_id, ts in [*visits, ("s", "1.1.2042")]
    ]
    for entity, records in {PAYMENTS: payment_records, VISITS: visit_records}.items():
        add_file(tmp_path, entity.table, make_raw_arrow(entity, records), "part")
    instalment = Decimal("33.33")
    arrears_df = analytics.instalment_arrears(
        spark, write_exports(tmp_path, deals=deals)
    )
    assert sorted(collect_tuples(arrears_df)) == [
        (
            "s",
            2,
            date(2024, 1, 31),
            instalment,
            instalment,
            date(2024, 1, 25),
            0,
            "settled",
        ),
        (
            "s",
            3,
            date(2024, 3, 1),
            instalment,
            instalment,
            date(2024, 3, 11),
            10,
            "settled",
        ),
        ("s", 4, date(2024, 3, 31), Decimal("33.34"), 10, None, 40, "31-60"),
    ]


def test_settlement_dates_match_brute_force_search(spark):
    rng = random.Random(1)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(200)]
    deal_ids = [str(number) for number in range(80)]
    course = {
        "initial_amount_paid": "50",
        "offer_total_amount": "450",
        "course_duration": "5",
    }
    payments = [
        (
            rng.choice(deal_ids),
            rng.choice(days[::7]),
            Decimal(rng.choice([100, 100, 50, -100])),
        )
        for _ in range(300)
    ]
    arrears = instalment_arrears(
        make_deals(spark, [{"id": deal_id, **course} for deal_id in deal_ids]),
        table(
            spark, "deal_id string, payment_time date, amount decimal(18,2)", payments
        ),
        table(
            spark,
            "deal_id string, visit_time date",
            [(deal_id, day) for deal_id in deal_ids for day in days],
        ),
        as_of=days[150],
    ).collect()
    assert len(arrears) == 4 * len(deal_ids)
    for row in arrears:
        deal_payments, total_due = [
            entry[1:] for entry in payments if entry[0] == row.id
        ], 100 * (row.month_no - 1)
        balances = [
            sum(amount for paid_on, amount in deal_payments if paid_on <= day)
            for day in days[:151]
        ]
        expected_date = next(
            (days[n] for n in range(151) if min(balances[n:]) >= total_due), None
        )
        assert row.settled_on == expected_date
        assert row.amount_paid == min(max(balances[-1] - total_due + 100, 0), 100)
