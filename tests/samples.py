"""Synthetic exports: a small example that can be verified by hand, plus edge-case datasets."""

import csv
import io
import random

from leadledger.schema import CALLS, CONTACTS, DEALS, SPEND


def _parse_records(entity, text):
    return [
        dict(zip(entity.columns, row, strict=False))
        for row in csv.reader(io.StringIO(text))
    ]


WORKED_EXAMPLE = {
    "calls": _parse_records(
        CALLS,
        """\
1,1,01.01.2024 09:00,,,,
2,1,02.01.2024 09:00,89,Attended,Outbound,ЛОЖЬ
3,3,03.01.2024 09:00,90,Attended,Outbound,1
4,4,03.01.2024 09:00,90,Attended,Outbound,1
5,4,04.01.2024 09:00,90,Attended,Inbound,False
6,5,05.01.2024 09:00,120,Attended,Outbound,0
7,5,06.01.2024 09:00,120,Attended,Outbound,0
8,6,07.01.2024 09:00,1000,Attended,Inbound,0
""",
    ),
    "contacts": _parse_records(
        CONTACTS,
        """\
1,Ann,01.01.2024 09:00,02.01.2024 09:00
2,Ann,01.01.2024 09:00,02.01.2024 09:00
3,Ann,03.01.2024 09:00,03.01.2024 09:00
4,Bob,04.01.2024 09:00,04.01.2024 09:00
5,False,05.01.2024 09:00,05.01.2024 09:00
6,,06.01.2024 09:00,bad
""",
    ),
    "deals": _parse_records(
        DEALS,
        """\
1,1,Ann,03.01.2024 10:00,10.01.2024,Payment Done,1000,4000,Ads,Web,Berlin,,б1,A,6,2
1,1,Ann,03.01.2024 10:00,10.01.2024,Payment Done,1000,4000,Ads,Web,Berlin,,б1,A,6,2
2,1,Ann,03.01.2024 10:00,10.01.2024,Payment Done,1000,4000,Ads,Web,Berlin,,б1,A,6,2
3,3,Ann,05.01.2024 09:00,05.01.2024,Payment Done,700,3000,Ads,Web,Berlin,,B2,A,6,1
4,4,Bob,06.01.2024 12:00,,Unpaid,,2000,Ads,Web,-,,Б2,B,6,
5,4,Bob,01.03.2024 08:00,09.03.2024,Lost,9,,Organic,," Berlin ",Expensive,B1,B,,
6,4,Bob,02.03.2024 08:00,04.03.2024,Lost,€ 500,,Ads,Design,unknown,,,,11,
7,5,Cy,03.03.2024 08:00,,ОПЛАЧЕНО,300,1000,,Design,Munich,,a2,A,11,10
8,3,Ann,bad,04.03.2024,New Lead,,,Ads,,,,,,,
9,6,,04.03.2024 08:00,,,,,Organic,,,,,,,
""",
    ),
    "spend": _parse_records(
        SPEND,
        """\
01.01.2024,Ads,c1,1000,50,200
01.01.2024,Ads,c1,1000,50,200
02.01.2024,Ads,,500,x,50
03.01.2024,Organic,,,,0
04.01.2024,,c2,100,5,150
""",
    ),
}

# Includes both boundaries of a one-hour interval, a time in a DST gap and one in a DST overlap.
_TIMES = [
    "31.03.2024 01:30",
    "31/3/2024 2:30",
    "2024-03-31 02:30:00",
    "31.03.2024 02:30:01",
    "31.03.2024 23:59:59",
    "1-4-2024",
    "30.04.2024 10:00",
    "27.10.2024 02:30",
    " 31.12.2023 ",
    "31.02.2024",
    None,
]
_CONTACT_IDS = (
    ["switchboard"] * 6 + [f"900000000000000000{n}" for n in range(8)] + ["007", None]
)
_OWNERS = ["Ann", "Ann", "ann", " Ann", "Bob", "False", "Unknown", "N/A", None]
_AMOUNTS = [
    "0",
    "1",
    "9",
    "-40.5",
    "12e2",
    "0.005",
    "333.335",
    "€ 12,5",
    "1.200,50",
    "",
    None,
]
_SOURCES = ["Ads", "Ads", "ads", "Ads ", "Unknown", "Рассылка", "😀", "null", None]
_STAGES = [
    "Unpaid",
    "ОПЛАЧЕНО",
    "Payment Done",
    "Closed LOST",
    "отказ",
    "New",
    "new ",
    None,
]
_COUNTS = ["0", "2", "10", "6.9", "-1", "x", None]
_EDGE_CASE_CELLS = {
    CALLS: {
        "id": [f"c{n}" for n in range(60)] + [None],
        "contact_id": [*_CONTACT_IDS, "stranger"],
        "call_start_time": _TIMES,
        "duration_seconds": [
            "0",
            "89",
            "90",
            "90.9",
            "-7",
            "120",
            "121",
            "4e4",
            "abc",
            None,
        ],
        "call_status": ["Attended", "Not Answered", None],
        "call_type": ["Inbound", "inbound", "NaN"],
        "scheduled_in_crm": ["ЛОЖЬ", "True", "1.0", "yes", "7", None],
        "call_owner_name": _OWNERS,
    },
    CONTACTS: {
        "id": [*_CONTACT_IDS, *(f"k{n}" for n in range(90))],
        "contact_owner_name": _OWNERS,
        "created_time": _TIMES,
        "modified_time": _TIMES,
    },
    DEALS: {
        "id": ["reused"] * 20 + [f"d{n}" for n in range(30)] + [None] * 8,
        "contact_id": [*_CONTACT_IDS, *(f"k{n}" for n in range(0, 90, 9))],
        "deal_owner_name": [*_OWNERS, "Cy"],
        "created_time": _TIMES,
        "closing_date": [*_TIMES, *[None] * 6, "1.2.2025"],
        "stage": _STAGES,
        "initial_amount_paid": _AMOUNTS,
        "offer_total_amount": _AMOUNTS,
        "source": [*_SOURCES, "Organic"],
        "product": ["Web", " Web\t", "\xa0", "Data", None],
        "city": [f"Town {n}" for n in range(20)]
        + ["-", " — ", " None", "UNKNOWN", " ", None] * 2,
        "lost_reason": ["Duplicate", "none", "None", " ", None, None],
        "language_level": ["a1", " б1 ", "Б2", "С2", "B1-B2", None],
        "quality": ["A", "a", "B", None],
        "course_duration": _COUNTS,
        "months_of_study": _COUNTS,
        "campaign": ["spring", "Unknown", None],
        "notes": [None, None, 'said "maybe",\r\nlater\\', " padded ", "#1 😀\n"],
    },
    SPEND: {
        "spend_date": _TIMES,
        "source": [*_SOURCES, "Billboard"],
        "campaign": ["spring", "autumn", None],
        "impressions": _COUNTS,
        "clicks": _COUNTS,
        "spend": [*_AMOUNTS, "-1500"],
        "ad_name": ["banner", None],
    },
}


def make_edge_case_exports(rows=240, seed=1):
    """Generate low-cardinality exports with frequent ties, nulls, duplicates and hot keys."""
    rng = random.Random(seed)
    exports = {}
    for entity, choices in _EDGE_CASE_CELLS.items():
        records = []
        for _ in range(rows):
            record = {name: rng.choice(values) for name, values in choices.items()}
            if records and rng.random() < 0.3:
                new_ids = {
                    name: record[name]
                    for name in entity.identifiers
                    if rng.random() < 0.7
                }
                record = rng.choice(records) | new_ids
            records.append(record)
        positions = rng.sample(range(10 * rows), rows)
        exports[entity.slug] = [
            record | {"row_pos": position}
            for record, position in zip(records, positions, strict=True)
        ]
    return exports


# No deal has an id or closes in its first month, all payments and spend are negative, every call
# is short and there are no contacts.
DEGENERATE_EXPORTS = {
    "calls": [
        {"call_start_time": "1.1.2024", "duration_seconds": str(n)} for n in (1, 2, 3)
    ],
    "deals": [
        {
            "stage": "Paid",
            "initial_amount_paid": "-5",
            "source": "Ads",
            "deal_owner_name": "Ann",
        },
        {
            "stage": "Paid",
            "initial_amount_paid": "-7",
            "offer_total_amount": "100",
            "city": "Ulm",
        },
        {"stage": "Paid", "created_time": "31.1.2024", "closing_date": "1.4.2024"},
    ],
    "spend": [{"spend_date": "1.1.2024", "source": "Ads", "spend": "-10"}],
}
