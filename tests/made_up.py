"""Synthetic study tables for tests. All names are fictional, and the corrupt values are intentional."""

from __future__ import annotations

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
WHOLE = pa.int64()
NUMBER = pa.float64()
TIME = pa.timestamp("us")
_READING_FIELDS = {
    "participant": TEXT,
    "recording": TEXT,
    "sampled_at": TIME,
    "pupil_right": TEXT,
    "pupil_left": TEXT,
    "movement_type": TEXT,
    "duration": NUMBER,
}
_FORM_FIELDS = {
    "response_id": WHOLE,
    "participant": TEXT,
    "submitted_at": TIME,
    "score_original": NUMBER,
    "score_extended": NUMBER,
}
SCHEMAS = {
    "gaze_samples": {
        "file_name": TEXT,
        "row_in_file": WHOLE,
        "exported_at": TIME,
        "project_name": TEXT,
        **_READING_FIELDS,
    },
    "gaze_feed": {"sample_id": WHOLE, "received_at": TIME, **_READING_FIELDS},
    "questionnaire_pre": _FORM_FIELDS,
    "questionnaire_post": _FORM_FIELDS,
    "export_files": {"file_path": TEXT, "modified_at": TIME, "file_text": TEXT},
    "questionnaire_files": {"file_name": TEXT, "wave": TEXT, "file_bytes": pa.binary()},
    "events": {
        "event_id": WHOLE,
        "ts": TIME,
        "user_id": WHOLE,
        "event_type": TEXT,
        "value": NUMBER,
    },
}

# Just before the daylight saving transition in New York, which skips 02:00-03:00.
START_TIME = datetime.datetime(2024, 3, 10, 1, 58)
PARTICIPANTS = [
    "Ann",
    "ann",
    "Ann ",
    "Bo, pilot",
    'Cy "C"',
    "Zoë",
    "Zoe\u0308",
    "\uff21",
    "\U0001f600",
    "",
    "Di",
    "Ed",
]
DIRTY_DIAMETERS = [
    None,
    "0,00",
    "0.00",
    "0,0",
    "0",
    " 0,00",
    "-1,00",
    " 3,25 ",
    "3,1E+00",
    "+.5",
    "4,",
    "3,1,4",
    "err",
]
DIRTY_DIAMETERS += [
    "",
    "NaN",
    "Infinity",
    "1e999",
    "3d",
    "0x1p2",
    "3,25 mm",
    "3,2\n",
    "\t3,2",
    "\u0663",
    "1_0",
    ",",
]
MOVEMENTS = (
    ["Fixation"] * 6
    + ["Saccade"] * 4
    + ["EyesNotFound", "Unclassified", "fixation", "Fixation ", None]
)
DURATIONS = [
    20.0,
    150.0,
    150.5,
    151.0,
    400.0,
    400.0,
    899.0,
    900.0,
    9000.0,
    0.0,
    -5.0,
    None,
    math.nan,
    math.inf,
]


def table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every study table to Parquet, using an empty table for any that is not provided."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_readings(rng: random.Random, n_rows: int) -> list[dict]:
    """Generate samples in short runs of the same recording and movement, with about a third in one recording."""
    rows, row = [], {}
    for i in range(n_rows):
        if not row or rng.random() < 0.12:
            recording_key = (
                rng.choice([*PARTICIPANTS, None]),
                rng.choice(["R1", "R2", "R10", "r1", None]),
            )
            row["participant"], row["recording"] = (
                ("Rig", "Run") if rng.random() < 0.33 else recording_key
            )
        if "duration" not in row or rng.random() < 0.4:
            row["movement_type"], row["duration"] = rng.choice(MOVEMENTS), rng.choice(
                DURATIONS
            )
        for eye in ("pupil_right", "pupil_left"):
            is_dirty = rng.random() < 0.15
            row[eye] = (
                rng.choice(DIRTY_DIAMETERS)
                if is_dirty
                else f"{rng.randint(2, 5)},{rng.randint(10, 99)}"
            )
            row[eye] = None if rng.random() < 0.08 else row[eye]
        sampled_at = (
            None
            if rng.random() < 0.05
            else START_TIME + datetime.timedelta(seconds=i * 0.7)
        )
        rows.append({**row, "sampled_at": sampled_at})
    return rows


def make_dirty_samples(rng: random.Random, n_rows: int = 900) -> list[dict]:
    file_names = [
        "b_letter.csv",
        "t10.csv",
        "t2.csv",
        "Letter.csv",
        "z_letter (1).csv",
        "é.csv",
        "a.csv",
        "letter.csv",
    ]
    rows, line_number = [], 0
    for i, row in enumerate(make_readings(rng, n_rows)):
        file_index = i * len(file_names) // n_rows
        line_number += rng.choice([1, 1, 1, 1, 2, 30])
        month_offset = file_index * 5 % 3 if rng.random() < 0.97 else rng.randrange(3)
        rows.append(
            {
                **row,
                "file_name": file_names[file_index],
                "row_in_file": line_number - 700 * file_index,
                "exported_at": datetime.datetime(
                    2023 + month_offset // 2,
                    (10 + month_offset) % 12 + 1,
                    1 + file_index,
                ),
                "project_name": rng.choice(
                    ["Test group experiment", "Control group experiment", "x", None]
                ),
            }
        )
    rng.shuffle(rows)
    return rows


def make_dirty_feed(rng: random.Random, n_samples: int = 500) -> list[dict]:
    rows, sample_id = [], 0
    for i, row in enumerate(make_readings(rng, n_samples)):
        sample_id += rng.choice([1, 1, 1, 3, 2000])
        delay = rng.choice([0.2, 0.2, 10, 10.001, 200])
        received_at = START_TIME + datetime.timedelta(seconds=i * 0.7 + delay)
        rows.append({**row, "sample_id": sample_id, "received_at": received_at})
    rows += rng.choices(rows, k=n_samples // 5)
    rng.shuffle(rows)
    return rows


def make_dirty_forms(rng: random.Random, participants: list[str | None]) -> list[dict]:
    response_ids = sorted(rng.sample(range(1000), len(participants)))
    rows = [
        {
            "response_id": response_id,
            "participant": participant,
            "submitted_at": (
                None
                if i % 5 == 0
                else START_TIME + datetime.timedelta(days=rng.randrange(30))
            ),
            "score_original": [80.0, None, 85.0, 91.0, math.inf][i % 5],
            "score_extended": [110.0, 120.0, 131.0, 120.0, math.nan, 104.0][i % 6],
        }
        for i, (response_id, participant) in enumerate(zip(response_ids, participants))
    ]
    rng.shuffle(rows)
    return rows


def make_dirty_events(rng: random.Random, n_events: int = 300) -> list[dict]:
    rows = [
        {
            "event_id": rng.randrange(8),
            "ts": rng.choice(
                [
                    None,
                    *(
                        START_TIME + datetime.timedelta(hours=hour)
                        for hour in range(12)
                    ),
                ]
            ),
            "user_id": rng.choice([1, 1, 1, 2, 3, 4, None]),
            "event_type": rng.choice(
                ["view", "view", "click", "View", "purchase", None]
            ),
            "value": rng.choice(
                [1.5, 2.0, 7.25, -3.0, 40.0, None, math.nan, -math.inf]
            ),
        }
        for _ in range(n_events)
    ]
    duplicate = {
        "event_id": 3,
        "ts": START_TIME,
        "user_id": 2,
        "event_type": "view",
        "value": 2.0,
    }
    return [
        *rows,
        *[duplicate] * (n_events // 2),
        {**duplicate, "user_id": 9, "value": None},
    ]


def make_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "gaze_samples": make_dirty_samples(rng),
        "gaze_feed": make_dirty_feed(rng),
        "questionnaire_pre": make_dirty_forms(
            rng, [*PARTICIPANTS[2:], "Stranger", *PARTICIPANTS[:4], None]
        ),
        "questionnaire_post": make_dirty_forms(
            rng, [*sorted(PARTICIPANTS)[:10], "Di", None, "Ann"]
        ),
        "events": make_dirty_events(rng),
    }
