"""A small synthetic dataset for one month in which nearly every value is an edge case.

Values are sampled from short lists to produce key collisions, exact boundary values and nulls on
both sides of joins. The first value in each list is a hot key, chosen for a third of the samples.
"""

from __future__ import annotations

import random
from datetime import timedelta

from tests.support import at

PERSON_NAMES = [
    *(
        "Mia Moss",
        "mia moss",
        "Mia Moss ",
        "Éva Elm",
        "éva elm",
        "Hana Head",
        "hana head",
    ),
    *(
        "Rae Reed",
        "Top Boss",
        "Loop One",
        "Loop Two",
        "Self Made",
        "Idle Ivy",
        "Pat Pine\t",
    ),
    *(" NA", "NA", "", " ", None),
]
STUDENT_IDS = [
    *(f"PS{number}" for number in range(1, 60)),
    *(
        "ps1",
        "PS1 ",
        "Administrative Profile",
        "old ADMINISTRATIVE profile",
        "Administrative",
    ),
    *("Administrative Profile", "Administrative Profile", "n/a", None, None),
]
FIRST_NAMES = [
    "Ada",
    "ADA",
    " Ada ",
    "Ada\t",
    "Åsa",
    "åsa",
    "Bo",
    "Additional",
    " ",
    "NA",
    None,
]
LAST_NAMES = [
    "Ash",
    "ash ",
    "Birch",
    "Hours",
    "HOUR x",
    "Ahs",
    "Kerr",
    "Kerr",
    " ",
    "",
    None,
]
MASTER_STUDENT_NAMES = [
    *(
        "Ada Ash",
        " ada ash ",
        "Åsa Birch",
        "Bo Kerr",
        "Bo Birch",
        "Additional Hours",
        " ",
        "null",
    ),
    *(f"Cy Cedar {number}" for number in range(40)),
    None,
]
LABELS = [
    *(
        "1:1 meeting",
        "1 to 1",
        "1-1",
        "1 on 1 WhatsApp",
        "Advising SESSION",
        "Sessions 1:1",
    ),
    *(
        "NS1",
        "ns 2",
        "No Show",
        "no show - 15 chr",
        "no show - 15 ch",
        "  no show         ",
    ),
    *(
        "Missed Meeting",
        "missed meeting ",
        "missed meeting\n",
        "no response",
        "No Response (date)",
    ),
    *(
        "MPR",
        "mpr ",
        "weekly report",
        "student task",
        "Student task report",
        "student comms",
    ),
    *("student tasK", "ſession", "WhatsApp 👍", "timesheet", "TİMESHEET", "PS2 essay"),
    *(
        "ps4 (date) in May",
        "April catch-up",
        "maybe",
        "éjuly",
        "dismay, may",
        "essay",
        "essay ",
    ),
    *(
        "2025-06-01",
        "2025-02-31T 10:00 Z ",
        " 2025-06-01",
        "24:00",
        "12:30\n",
        "NOW",
        " 5 ",
        "-1",
    ),
    *(
        "5373484.5",
        "1e3",
        'a "quoted", \\ label\r\nin two lines',
        " NA",
        "NA",
        "   ",
        "",
        None,
    ),
]
DATES = [
    *(
        "2025-06-03",
        "2025-06-04",
        "2025-06-09",
        "2025-06-10",
        "2025-06-16",
        "2025-06-17",
    ),
    *("2025-06-30", "2025-07-01", "2025-05-31"),
    *("2025-06-03 00:00:00", " 2025-06-03", "2025-06-031"),
    *("2025-6-3", "03/06/2025", "2025-06-31", "tbc", "N/A", None),
]
MINUTES = [30, 5, 10, 15, 20, 21, 25, 0, -10, 60, 210, 721, 10**12, None]
HOURS = [
    0.1,
    0.2,
    0.5,
    0.33333,
    0.5167,
    0.0,
    -3.5,
    3.5,
    3.4,
    8.0,
    12.0,
    12.01,
    -12.0,
    4e-5,
    None,
]
MINUTE_STRINGS = [
    *("30", " 21 ", "0", "-5", "+5"),
    *("12.7", "1e3", "45 min", "\t7", "\v8", "٣٠", " ", None),
]
HOUR_STRINGS = [
    *("0.5", "3.5", ".5", "5.", "1e1"),
    *("1e", "0,75", "-3.5", "12.01h", ".", "1\n", "nan", None),
]
BILLING = ["Billable", "Non Billable", "Non Billable ", "non billable", "No", "", None]
CATEGORIES = [
    *(None, "No Show", "Student Session", "Administrative Task", "Student Task"),
    *("no show", ""),
]
REMARKS = [
    *(None, None, "ok", ""),
    *("Please rectify the AM/PM Error", "Dummy entry - Disapproved for payment"),
]
STATUSES = ["Part Time", "Full Time", "part time", "Part Time ", None]
COUNTRIES = ["Norvia", "Ålmark", "Zed ", "N/A", None]


def generate_edge_case_month(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)

    def sample_values(*pools):
        return tuple(
            pool[0] if rng.random() < 1 / 3 else rng.choice(pool) for pool in pools
        )

    def sample_timestamp():
        day = rng.choice([1, 2, 2, 2, 2, 5, 9, 30])
        offset = timedelta(
            minutes=rng.choice([0, 30, 60, 90, 150]), microseconds=rng.randrange(2)
        )
        return at(day, 23) + offset

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 5)

    entry_pools = (
        FIRST_NAMES,
        LAST_NAMES,
        LABELS,
        DATES,
        MINUTE_STRINGS,
        HOUR_STRINGS,
        BILLING,
        PERSON_NAMES,
    )
    line_pools = (
        STUDENT_IDS,
        MASTER_STUDENT_NAMES,
        LABELS,
        DATES,
        MINUTES,
        HOURS,
        BILLING,
        CATEGORIES,
    )
    logged_by_names = [
        name for name in PERSON_NAMES if name not in ("Idle Ivy", "éva elm")
    ]
    lines = add_duplicates(
        [
            sample_values(*line_pools, logged_by_names, PERSON_NAMES[7:], REMARKS)
            for _ in range(700)
        ]
    )
    line_ids = rng.sample(range(-50, 2_000), len(lines))

    def make_student_row():
        return (
            *sample_values(STUDENT_IDS),
            rng.choice(MASTER_STUDENT_NAMES),
            *sample_values(COUNTRIES, PERSON_NAMES),
        )

    def make_correction_row(correction_id):
        [line_id] = sample_values([*line_ids[:150], 5_000, 5_001])
        values = (
            rng.choice([None, value]) for value in sample_values(LABELS, MINUTES, HOURS)
        )
        return (
            correction_id,
            line_id,
            rng.random() < 0.06,
            *values,
            sample_timestamp(),
        )

    return {
        "timesheet_export": add_duplicates(
            [(*sample_values(*entry_pools), sample_timestamp()) for _ in range(300)]
        ),
        "entry_sheet": [
            (line_id, *values, sample_timestamp())
            for line_id, values in zip(line_ids, lines)
        ],
        "student_master": add_duplicates(
            [make_student_row() for _ in range(60)] + [("PS2", "Ada Ash")] * 9
        ),
        "student_master_prior": add_duplicates([make_student_row() for _ in range(50)]),
        "mentors": add_duplicates(
            [sample_values(PERSON_NAMES, PERSON_NAMES[7:], STATUSES) for _ in range(25)]
        ),
        "meeting_reports": add_duplicates(
            [
                (
                    *sample_values(STUDENT_IDS, PERSON_NAMES, PERSON_NAMES, DATES),
                    sample_timestamp(),
                )
                for _ in range(80)
            ]
        ),
        "extra_hours": add_duplicates(
            [sample_values(PERSON_NAMES, [*HOURS, 1e9]) for _ in range(25)]
        ),
        "entry_corrections": add_duplicates(
            [make_correction_row(correction_id) for correction_id in range(200)]
        ),
        "exempt_loggers": [("Hana Head",), ("NA",)],
    }
