"""Synthetic hospital data covering edge cases: ties, nulls, duplicates and boundary values.

Values are sampled from small pools so that they collide often. Keys are skewed: one patient has a
third of the encounters, and one encounter has a large share of the procedures. Malformed text is
intentional.
"""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.rows import make_csv_lines, jan, write_tables

EXPORT_DAYS = [date(2021, 12, 31), jan(2), jan(6), jan(7), jan(10), jan(14)]
EVENT_DAYS = [
    date(2021, 12, 30),
    date(2021, 12, 31),
    *map(jan, (1, 5, 6, 12, 13, 30, 31)),
]
# Clocks in the test session's time zone skip the hour after 02:00 on this day.
DST_START_DATE = date(2022, 3, 13)

PATIENT_IDS = [f"p-{i}-x" for i in range(24)] + [" p-1-x", "p–2-x", "P-3-X", ""]
PAYER_IDS = ["y-0-x", "y-1-x", "y-2-x", "y-3-x"]
TEXTS = [
    None,
    "",
    " ",
    " plain ",
    "a-b-c",
    'say "hi", \\',
    "two\r\nlines",
    "😀 é\t",
    "\x0bx",
]
AMOUNTS = [None, *map(Decimal, ("0", "-5", "10", "10", "12.5", "15", "20.01", "9000"))]
HUGE_AMOUNT = Decimal("9999999999999999.99")
CLASSES = ["inpatient"] * 4 + [
    "INPATIENT",
    "Emergency",
    "urgentcare",
    "télé",
    "inpatient ",
    None,
]
MICROSECOND = timedelta(microseconds=1)
DURATIONS = [
    *(timedelta(hours=hours) for hours in (0, 1, 1, 2, 2, 2, 4, 22, 24, 48, -1, -25)),
    *(timedelta(seconds=seconds) for seconds in (89, 90, 150, -90)),
    timedelta(hours=24) - MICROSECOND,
    timedelta(hours=2) - MICROSECOND,
]

PATIENT_VALUES = {
    "birthdate": [
        None,
        date(2000, 2, 29),
        date(1992, 1, 6),
        date(1, 1, 1),
        date(2022, 1, 6),
    ],
    "deathdate": [None, None, None, jan(1), jan(7), jan(12), date(9999, 12, 31)],
    "first_name": [
        "mARY-jo",
        " Mary-Jo ",
        "élan",
        "o'neil",
        "𝐀b_c d3e",
        "",
        *"abcdef",
        None,
    ],
    "last_name": ["quill", "QUILL ", "del mar", "Ødegård", *"uvwxyz"],
    "marital": ["M", "S", "D", "m", None],
    "gender": ["F", "M", " F", None],
    "race": ["a::b", "a", "", None],
    "ethnicity": ["c", "b::c", "non-x"],
    "birthplace": TEXTS,
    "address": TEXTS,
    "city": ["Ashby", "ASHBY", " Ashby"],
    "state": ["North", "", None],
    "county": ["Elm", "Oak", None],
    "zip": ["02134", "2134", "02134-1", None],
}


def _generate_snapshot_rows(
    rng: Random, ids: list[str], value_pools: dict[str, list]
) -> list[dict]:
    def perturb(row: dict) -> dict:
        column = rng.choice(list(value_pools))
        return row | {column: rng.choice(value_pools[column])}

    rows = []
    for i, key in enumerate([*ids, None]):
        initial_row = {column: rng.choice(pool) for column, pool in value_pools.items()}
        row = initial_row
        for day in EXPORT_DAYS[rng.choice([0, 0, 0, 2, 4]) if i else 0 :]:
            row = rng.choice(
                [row, row, perturb(row), perturb(perturb(row)), initial_row]
            )
            exported_rows = rng.choices(
                [[row], [], [row, row], [row, perturb(row)]], [14, 3, 1, 2]
            )[0]
            rows += [
                record | {"id": key, "export_date": day} for record in exported_rows
            ]
    return rows


def _generate_event_timestamps(rng: Random) -> dict:
    day = rng.choice([*EVENT_DAYS, DST_START_DATE])
    start = datetime.combine(day, time(rng.choice([0, 1, 2, 2, 4, 6, 8, 22])))
    stop = start + rng.choice(DURATIONS)
    deadline = datetime.combine(stop.date(), time(1)) + timedelta(days=1)
    return {
        "start_ts": start if rng.random() > 0.04 else None,
        "stop_ts": stop if rng.random() > 0.06 else None,
        "received_at": rng.choice([stop] * 6 + [deadline - MICROSECOND, deadline]),
    }


def _add_duplicates(rng: Random, rows: list[dict], amount_column: str) -> list[dict]:
    """Add duplicates of some rows, either exact or with changed amounts or timestamps."""
    for row in rng.choices(rows, k=len(rows) // 4):
        resent = {"received_at": row["received_at"] + timedelta(days=3)}
        corrected = {amount_column: rng.choice(AMOUNTS)}
        overrides = [
            {},
            resent,
            corrected,
            resent | corrected,
            _generate_event_timestamps(rng),
            {"stop_ts": None},
        ]
        rows.append(row | rng.choice(overrides))
    rng.shuffle(rows)
    return rows


def _random_patient_id(rng: Random) -> str | None:
    return (
        PATIENT_IDS[0]
        if rng.random() < 1 / 3
        else rng.choice([*PATIENT_IDS, "?", None])
    )


def _generate_encounters(rng: Random) -> list[dict]:
    rows = [
        {
            "id": rng.choice([f"e-{i}-x"] * 30 + [f" e–{i - 1}-x", None]),
            "patient": _random_patient_id(rng),
            "organization": rng.choice(["north", "south", None]),
            "payer": rng.choice([*PAYER_IDS * 6, "?", None]),
            "encounterclass": rng.choice(CLASSES),
            "code": rng.choice(["1", "01", None]),
            "description": rng.choice(TEXTS),
            "base_encounter_cost": rng.choice(AMOUNTS),
            "total_claim_cost": HUGE_AMOUNT if i % 90 == 0 else rng.choice(AMOUNTS),
            "payer_coverage": rng.choice(AMOUNTS),
            "reasoncode": rng.choice(["7", "07", None]),
            "reasondescription": rng.choice(TEXTS),
            **_generate_event_timestamps(rng),
        }
        for i in range(500)
    ]
    return _add_duplicates(rng, rows, "total_claim_cost")


def _generate_procedures(rng: Random, encounters: list[dict]) -> list[dict]:
    rows = []
    for encounter in rng.choices(encounters[:250], k=700) + [{"id": "e-0-x"}] * 200:
        inherited = {
            key: encounter[key]
            for key in encounter.keys() & {"start_ts", "stop_ts", "patient"}
        }
        row = {
            "encounter": rng.choice([encounter["id"]] * 30 + ["?"]),
            "patient": _random_patient_id(rng),
            "code": rng.choice([*"123456", "01", "é", None, str(rng.randrange(150))]),
            "description": rng.choice(TEXTS),
            "base_cost": rng.choice(AMOUNTS),
            **_generate_event_timestamps(rng),
        }
        rows.append(row | inherited if rng.random() < 0.7 else row)
    return _add_duplicates(rng, rows, "base_cost")


def _generate_encounter_lines() -> list[dict]:
    timestamps = [
        "2022-01-01T02:03:04Z",
        "2022-03-13 02:30:00",
        "2022-02-30 00:00:00",
        "2022-01-01",
    ]
    timestamps += [
        "2022-01-01 24:00:00",
        "2022-01-01 00:00:60",
        "0000-01-01 00:00:00",
        '""',
    ]
    amounts = [
        "-0.5",
        "007",
        "1.",
        "1.234",
        '"1,204.50"',
        "1" * 17,
        " 1",
        '"1\n"',
        "n/a",
        "١",
    ]
    return [
        *make_csv_lines(1, "ID,Start_ts", *(f"a,{text}" for text in timestamps)),
        *make_csv_lines(2, "total_claim_cost,id", *(f"{text},b" for text in amounts)),
        *make_csv_lines(
            3,
            '"id",description,Id,extra',
            'c,"say ""hi"",\nthen go",ignored,1',
            'c,"""",,-0',
            'c,"' + '""x' * 5000 + '",,2.5',
            'c,"unclosed,,3',
            'c,in"side,,4',
            'c,"after"wards,,5',
            "too,few",
            "one,too,many,fields,here",
            "",
            '"id",description,Id,extra',
        )[::-1],
        *make_csv_lines(4, 'id,"broken', "d,1"),
        *make_csv_lines(5, "id,stop_ts"),
        *make_csv_lines(6, "skipped", "id", "", "12", "-3")[1:],
        *make_csv_lines(
            7, "stop_ts,code,x", "2022-01-01 00:00:00,1,", "2022-01-01T00:00:00Z,1.50,"
        ),
    ]


def _generate_patient_lines() -> list[dict]:
    birthdates = [
        "2000-02-29",
        "1900-02-29",
        "0000-01-01",
        "0001-01-01",
        "2000-1-1",
        "2000-01-01 ",
        "",
    ]
    return [
        *make_csv_lines(
            1,
            "Id,FIRST_NAME,last_name,birthdate",
            *(f"a,b,c,{text}" for text in birthdates),
        ),
        *make_csv_lines(
            2, "id,first_name,deathdate,zip", ',"",soon,02134', 'a,"b,2022-01-01,1'
        ),
        *make_csv_lines(
            3, "id,first_name,last_name,deathdate,zip", "a, , ,9999-12-31,02134"
        ),
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all raw tables, keyed by table name."""
    rng = Random(seed)
    payer_values = {
        "payer_name": ["Mutual", " Mutual", 'A, "B"', "C", None],
        "address": TEXTS,
    }
    encounters = _generate_encounters(rng)
    return {
        "patients": _generate_snapshot_rows(rng, PATIENT_IDS, PATIENT_VALUES),
        "payers": _generate_snapshot_rows(rng, PAYER_IDS, payer_values),
        "encounters": encounters,
        "procedures": _generate_procedures(rng, encounters),
        "encounter_lines": _generate_encounter_lines(),
        "patient_lines": _generate_patient_lines(),
    }


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    return write_tables(folder, **generate_edge_case_tables(seed))
