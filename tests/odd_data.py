"""Generate a small synthetic test dataset with far more data quality issues than real data.

Timestamps fall on ten-minute intervals or one microsecond off, so many are on or next to a window
boundary. Keys are skewed: one patient, one site, one store and one payload each account for about
a third of the rows.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from tests.rows import COUNTERS, make_archive_row, fields_of, make_message, utc
from wardtally.schemas import ARRIVAL_FIELDS, TARGET_DEPARTMENTS

_NUMERIC_VALUES = [
    None,
    "",
    "  ",
    "n/a",
    "12,5",
    "None",
    "-5",
    "0",
    " 045 ",
    "\t7\n",
    "+20",
    "1e2",
]
_NUMERIC_VALUES += [
    "0.5",
    "120",
    "120.5",
    "1440",
    "1441",
    "99999",
    "\u00a033",
    "15",
    "30",
]
_FLAGS = [None, "", "yes", "1", " TRUE ", "\ttrue", "false\u3000"]
_FLAGS += ["True", "False", "False", "FALSE"]
_DEPARTMENTS = [
    None,
    "",
    "  ",
    "\t",
    "None",
    "Unknown",
    "Other",
    "cardiology",
    " Cardiology ",
]
_DEPARTMENTS += ["\u00a0Neurology", "Nuerology", "Orthopädics", "Ear, Nose"]
_DEPARTMENTS += TARGET_DEPARTMENTS * 3
_ENTRIES = [
    None,
    (None, "x"),
    ("Site", None),
    ("Site", ""),
    ("Site", "S2"),
    (" Site", "S9"),
]
_ENTRIES += [
    ("Patient Age ", "61"),
    ("\tPatient Id", None),
    ("Patient Age", "3"),
    ("", ""),
]
_ENTRIES += [
    ("Note", 'said "ow"\\\nthen left 😀'),
    ("Note ", "chest pain"),
    ("Triage Level", "2"),
]
# Deliberately corrupted or unusual payloads.
_PAYLOADS = [
    None,
    "",
    " \r\n\t",
    "{}",
    "[]",
    "[{}]",
    "null",
    "7",
    '"text"',
    "true",
    "plain text",
]
_PAYLOADS += ["{'Patient Id': 'p1'}", '{"Patient Id": "p1",}', '{"Patient Id": "p']
_PAYLOADS += ["{} {}", "{},{}"]
_PAYLOADS += [
    '{"Patient Age": NaN}',
    '{"Patient Id": "p1"} x',
    '\n{\n"Patient Id":\t"p2"\r\n}\n',
]
_PAYLOADS += [
    '{"Patient Age": 40, "Patient Waittime": 1.5, "Patient Admission Flag": false, "Site": null}',
    '{"Patient Age": "1", "Site": "S1", "Patient Age": "2", "Site": "S3", "Patient Id ": "p4"}',
    '{"stored_at": "yesterday", "Vitals": {"pulse":[61,62]}, "Tags": [], "a.b": "é", "": ""}',
]
_COUNTERS = [None, "", "junk", "NaN", "-inf", " 12 ", "3.9", "-3.9", "1e30", "0"]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for the four fact tables."""
    rng = random.Random(7)
    archive_rows = _generate_archive(rng)
    return {
        "arrival_archive": archive_rows,
        "arrival_messages": _generate_messages(rng, archive_rows),
        "arrival_files": _generate_files(rng),
        "counter_readings": _generate_readings(rng),
    }


def _random_timestamp(rng: random.Random, start: str, hours: int) -> datetime:
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    return utc(start) + timedelta(minutes=10 * rng.randrange(6 * hours + 1)) + jitter


def _random_arrival(rng: random.Random, stored_at: datetime) -> dict:
    def sample_numeric_value() -> str | None:
        if rng.random() < 0.005:
            return rng.choice(["NaN", "inf", "-Infinity"])
        return rng.choice(
            [*_NUMERIC_VALUES, *(f"{rng.uniform(0, 99):.2f}" for _ in range(40))]
        )

    sent_at = stored_at - timedelta(minutes=rng.choice([0, 0, 1, 60, 61, -5, 3000]))
    invalid_dates = [
        None,
        "",
        "2024-02-30 10:00:00",
        "2024-01-05T10:00:00",
        " 2024-01-05 10:00:00",
    ]
    extra = [
        ("Site", f"S{rng.randrange(3)}"),
        *rng.choices(_ENTRIES, k=rng.randrange(3)),
    ]
    return make_archive_row(
        0,
        stored_at,
        rng.choice(["shared"] * 12 + [None, "", " p1"] + [f"p{n}" for n in range(21)]),
        sample_numeric_value(),
        sample_numeric_value(),
        rng.choice(_FLAGS),
        rng.choice(_DEPARTMENTS),
        patient_admin_date=rng.choice(
            invalid_dates + [f"{sent_at:%Y-%m-%d %H:%M:%S}"] * 15
        ),
        extra=rng.choice([None, []] + [extra] * 10),
    )


def _generate_archive(rng: random.Random) -> list[dict]:
    periods = [
        ("2024-01-10", 480, 400),
        ("2024-01-29", 48, 250),
        ("2024-01-30 22:30", 2, 90),
    ]
    rows = [
        _random_arrival(rng, _random_timestamp(rng, start, hours))
        for start, hours, count in periods
        for _ in range(count)
    ]
    replayed_row = rows[450] | {"patient_admin_date": "2024-01-29 08:00:00"}
    rows += rng.sample(rows, 40)
    rows += [
        replayed_row | {"stored_at": _random_timestamp(rng, "2024-01-29", 24)}
        for _ in range(120)
    ]
    rng.shuffle(rows)
    return [
        row | {"archive_id": archive_id} for archive_id, row in enumerate(rows, -10)
    ]


def _generate_messages(rng: random.Random, archive_rows: list[dict]) -> list[dict]:
    def sample_received_at() -> datetime:
        return _random_timestamp(rng, "2024-01-29", 120)

    retained_rows = [
        row for row in archive_rows if row["stored_at"] >= utc("2024-01-29")
    ]
    rows = rng.sample(retained_rows, 200) + [
        _random_arrival(rng, sample_received_at()) for _ in range(200)
    ]
    events = [(row["stored_at"], json.dumps(fields_of(row))) for row in rows]
    events += [(sample_received_at(), payload) for payload in _PAYLOADS * 2]
    events += [
        (_random_timestamp(rng, "2024-01-30", 30), events[0][1]) for _ in range(220)
    ]
    rng.shuffle(events)
    offsets = rng.sample([*range(500), *range(700, 1000)], len(events))
    return [
        make_message(
            offset, received_at, payload, partition=rng.choice([0] * 8 + [1, 5])
        )
        for offset, (received_at, payload) in zip(offsets, events)
    ]


def _generate_files(rng: random.Random) -> list[dict]:
    def generate_csv(num_rows: int) -> str:
        headers = rng.sample(
            [*ARRIVAL_FIELDS, "Note", "Site", "stored_at"], rng.randint(7, 9)
        )
        headers += rng.choice([[], [], ["Patient Age"]])
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerow(
            rng.choice(["{}", "{}", " {}", "{}\u00a0"]).format(header)
            for header in headers
        )
        for _ in range(num_rows):
            fields = fields_of(_random_arrival(rng, utc("2024-02-01")))
            cells = [fields.get(header) for header in headers]
            writer.writerow(
                rng.choice([cells] * 9 + [[], cells[:3], [*cells, ""], ["", ""]])
            )
        return rng.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix("\r\n")

    csv_texts = [
        "",
        "\ufeff",
        "\n\n",
        *(generate_csv(num_rows) for num_rows in (0, 1, 5, 9, 9, 20, 30, 1200)),
    ]
    csv_texts += [csv_texts[6]] * 6
    return [
        {
            "file_id": file_id,
            "file_name": f"export-{file_id}.csv",
            "loaded_at": _random_timestamp(rng, "2024-02-01", 3),
            "file_text": text,
        }
        for file_id, text in enumerate(csv_texts)
    ]


def _generate_readings(rng: random.Random) -> list[dict]:
    def maybe_corrupt(value: float) -> str | None:
        return rng.choice(_COUNTERS) if rng.random() < 0.06 else str(value)

    timestamps = sorted(_random_timestamp(rng, "2024-01-30", 8) for _ in range(300))
    totals_by_store, rows = {}, []
    for reading_id, read_at in zip(rng.sample(range(300), 300), timestamps):
        store_id = rng.choice([1] * 5 + list(range(2, 12)))
        previous_total = totals_by_store.get(store_id, 0) if rng.random() > 0.05 else 0
        total = totals_by_store[store_id] = previous_total + rng.randrange(9)
        counters = [total, total // 3, total // 2, total * 40.125, total * 2.675]
        department_counts = [
            ("Cardiology", maybe_corrupt(total // 4)),
            ("None", maybe_corrupt(total - total // 4)),
        ]
        null_entries = [None, (None, "4")]
        duplicate_entries = [("Cardiology", "1"), (" x", "2")]
        department_counts += rng.choice([[]] * 6 + [null_entries, duplicate_entries])
        rows.append(
            {"reading_id": reading_id, "store_id": store_id, "read_at": read_at}
            | dict(zip(COUNTERS, map(maybe_corrupt, counters)))
            | {"department_counts": rng.choice([None, []] + [department_counts] * 12)}
        )
    return rows
