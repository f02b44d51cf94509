"""Small edge-case tables. All values are synthetic, and the CSV is deliberately malformed.

Each column is sampled from a short list, so ties, duplicates and boundary values are common.
"""

import math
from datetime import date, datetime, timedelta
from random import Random

from dialmart.schema import MEASURES, RECORD_COLUMNS
from tests.support import CSV_HEADER, version

CALL_IDS = [f"0000{n:04x}-aaaa-4000-8000-000000000000" for n in range(400)]

# U+FF21 sorts before U+1F4DE by code point, and after it in UTF-16.
CUSTOMERS = ["CU000544", "cu000544", "CU000544 ", "", "Ａ", "\U0001f4de", None]
PHONES = [
    "05500000103",
    "05500000103",
    "00000000000",
    "05500000104",
    "05500000103\n",
    "",
    "0" * 21,
    None,
]
TOWERS = [
    "TW0001",
    "TW0001",
    "TW0002",
    "tw0001",
    " TW3",
    "invalid",
    "INVALID",
    "INVALID" + "x" * 300,
    "UNKNOWN",
    'TW,"4"',
    "",
    None,
]

# Year and month boundaries, and New York's daylight saving transitions.
BASE_TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2),
    datetime(2024, 4, 1),
    datetime(2024, 4, 30),
    datetime(2024, 4, 30, 9),
    datetime(2024, 5, 1),
    datetime(2024, 10, 1),
    datetime(2024, 11, 3, 1),
    datetime(2025, 1, 1),
]
OFFSET_SECONDS = [-3600, -0.000001, 0, 0, 7.5, 60, 1800, 3600, 3600.000001, 5400.000002]
TIMESTAMPS = [
    base + timedelta(seconds=offset)
    for base in BASE_TIMESTAMPS
    for offset in OFFSET_SECONDS
]

STAGED_VALUES = {
    "call_id": [
        *CALL_IDS,
        *map(str.upper, CALL_IDS[:40]),
        *[CALL_IDS[0], "cut", None] * 20,
    ],
    "customer_id": [*CUSTOMERS * 6, *(f"CU{n}" for n in range(40))],
    "phone_number": [*PHONES * 12, *(f"055000002{n:02d}" for n in range(40))],
    "tower_id": TOWERS,
    "call_type": [
        "Voice",
        "Sms",
        "Data",
        "Video-Call",
        "Vidéo",
        "UNKNOWN",
        "NULL",
        "a\r\nb",
        "",
        None,
    ],
    "call_duration_seconds": [0, -0.1, -30, 7.5, 60, 60.9, 1800, 3600, 259200, None],
    "data_usage_mb": [0, 0, 1.25, 9999999999.99, None],
    "signal_strength_dbm": [
        -999,
        -121,
        -120,
        -111,
        -110,
        -100,
        -90,
        -70,
        -40,
        -30,
        -29,
        99,
        None,
    ],
    "call_timestamp": [*[None] * 5, *TIMESTAMPS],
    "call_success": [True, False, False, False, None],
    "revenue_naira": [0, -300, 0.1, 300, 300.01, 800, 800.01, 2500, None, None],
    "network_type": ["4G", "5G", "5g", " 5G", "UNKNOWN", "", None],
    "roaming": [True, False, None],
}

FLAGS = ["Yes", "TRUE", "1", "y", "No", "false", "0", "N", "t", "1.0", " yes", "", None]
RAW_VALUES = STAGED_VALUES | {
    "phone_number": [
        *PHONES,
        "+2345500000103",
        "234234",
        "0550 000-0103",
        "٠٥٥",
        "none",
        "📞" * 14,
    ],
    "call_type": [
        "voice",
        "VOICE",
        "vIDEO-cALL",
        "m2m",
        "sms_BULK",
        " données ",
        "conference call",
        "",
        None,
    ],
    "call_duration_seconds": [0.0, -0.0, -0.1, 7.5, 60.9, math.nan, None],
    "data_usage_mb": [0.0, 1.5, math.nan, None],
    "signal_strength_dbm": [
        -120.5,
        -110.0,
        -80.5,
        -80.5,
        -80.5,
        -70.0,
        -30.0,
        3e9,
        math.nan,
        None,
    ],
    "call_timestamp": [
        *(str(ts) for ts in BASE_TIMESTAMPS * 3),
        "2024-04-30 23:59:59",
        "2024-02-29 00:00:00",
        "1500-01-01 00:00:00",
        "2023-02-29 00:00:00",
        "2024-04-01 24:00:00",
        "2024-04-01 00:00:60",
        "2024-4-1 0:00:00",
        "2024-04-01T00:00:00",
        " 2024-04-01 00:00:00",
        "2024-04-01 00:00:00\n",
        "2024-04-01 00:00:00.5",
        "2024",
        *("10/03/2024 02:30", "2024-03-10 02"),
        *("1/3/2024 02:30", "30/02/2024 02:30", "2024-03-10 24"),
        "",
        None,
    ],
    "call_success": FLAGS,
    "revenue_naira": [
        0.0,
        1.005,
        -1.005,
        2.675,
        300.0,
        800.0,
        99999999.994,
        99999999.995,
        math.nan,
        None,
    ],
    "roaming": FLAGS,
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = Random(seed)
    staged = _generate_records(rng, STAGED_VALUES, 500)
    feed = (
        _generate_records(rng, STAGED_VALUES | {"tower_id": [*TOWERS, "TW9"]}, 300)
        + staged[:20]
    )
    delivery_ids = rng.sample(range(10_000), len(feed))
    arrival_times = [
        datetime(2025, 1, day, hour) for day in (1, 2, 3) for hour in (0, 23)
    ]
    dates = [
        date(2023, 6, 1),
        *(ts.date() for ts in BASE_TIMESTAMPS),
        date(9999, 12, 31),
    ]
    return {
        "cdr_lines": _generate_lines(rng),
        "cdr_raw": _generate_records(rng, RAW_VALUES, 500),
        "call_records": staged + _generate_outage_records(rng),
        "call_feed": [
            record
            | {"delivery_id": delivery_id, "received_at": rng.choice(arrival_times)}
            for delivery_id, record in zip(delivery_ids, feed, strict=True)
        ],
        "customer_history": [
            version(
                key,
                customer_id=rng.choice(STAGED_VALUES["customer_id"]) or "never calls",
                customer_type=rng.choice(["Basic", "Standard", "Premium"]),
                phone_count=rng.randint(3, 6),
                effective_date=rng.choice(dates[:-1]),
                expiry_date=rng.choice(dates),
                is_current=rng.random() < 0.6,
            )
            for key in rng.sample(range(1000), 150)
        ],
        "known_towers": [
            (7, "TW0001", "Active"),
            (2, "UNKNOWN", "needs_repair"),
            (40, "TW8", "Active"),
        ],
        "holidays": [
            (day, name) for day in (None, *dates[:5]) for name in ("Kite Day", None)
        ],
    }


def _generate_records(rng: Random, values: dict[str, list], count: int) -> list[dict]:
    """Generate random records, exact duplicates, and duplicates with one column resampled."""
    records = [
        {name: rng.choice(values[name]) for name in RECORD_COLUMNS}
        for _ in range(count)
    ]
    for original in rng.choices(records, k=count // 2):
        column = rng.choice(RECORD_COLUMNS)
        records += [original, original | {column: rng.choice(values[column])}]
    records += [dict.fromkeys(RECORD_COLUMNS)] * 2
    rng.shuffle(records)
    return records


def _generate_outage_records(rng: Random) -> list[dict]:
    """Generate calls that mostly succeed, except during tower outages around two midnights."""
    records = []
    for record in _generate_records(rng, STAGED_VALUES, 400):
        is_outage = rng.random() < 0.15
        hour_offset = (
            rng.choice([-9, -2, -1, 0, 0, 6, 7, 14])
            if is_outage
            else rng.randint(48, 700)
        )
        timestamp = rng.choice(
            [datetime(2024, 3, 10), datetime(2024, 8, 1)]
        ) + timedelta(hours=hour_offset)
        overrides = {
            "tower_id": rng.choice(["TW50", "TW51"]),
            "call_timestamp": timestamp + timedelta(minutes=rng.choice([0, 0, 30])),
            "call_success": rng.random() > (0.85 if is_outage else 0.02),
        }
        records.append(record | overrides)
    return records


def _generate_lines(rng: Random) -> list[tuple]:
    def format_field(name: str, value) -> str:
        if value is None:
            value = rng.choice(["", "NULL", "N/A", "#N/A N/A", "None", "none", " "])
        elif name in MEASURES and rng.random() < 0.1:
            value = rng.choice(
                ["+9e1", "90", "90.0", "9.", ".5", " 1", "1d", "Infinity", "free"]
            )
        text = str(value).replace("\n", " ")
        needs_quotes = '"' in text or "," in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def format_line(record: dict, columns: list[str]) -> str:
        text = ",".join(
            format_field(name, record.get(name, 'a "note", long')) for name in columns
        )
        offset = rng.randrange(len(text))
        malformed = [
            "",
            " ",
            text[:offset],
            f'{text[:offset]}"{text[offset:]}',
            f"{text},",
            ",".join(columns),
        ]
        return rng.choice(malformed) if rng.random() < 0.2 else text

    headers = {
        "plain.csv": CSV_HEADER,
        "shuffled.csv": ",".join(rng.sample([*RECORD_COLUMNS, "note", "note", ""], 16)),
        "quoted.csv": ",".join(f'"{name}"' for name in RECORD_COLUMNS),
        "column_twice.csv": f"{CSV_HEADER},roaming",
        "column_missing.csv": CSV_HEADER.removesuffix(",roaming"),
        "upper_case.csv": CSV_HEADER.upper(),
        "stray_quote.csv": f'{CSV_HEADER},no"te',
        "blank_header.csv": "",
    }
    records = _generate_records(rng, RAW_VALUES, 100)
    lines = [
        ("only_header.csv", 1, CSV_HEADER),
        ("no_header.csv", 2, format_line(records[0], RECORD_COLUMNS)),
    ]
    for name, header in headers.items():
        columns = header.replace('"', "").split(",")
        file_lines = [
            header,
            *(format_line(record, columns) for record in rng.sample(records, 150)),
        ]
        lines += [(name, line_no, text) for line_no, text in enumerate(file_lines, 1)]
    lines += [
        ("resent.csv", line_no, text)
        for name, line_no, text in lines
        if name == "plain.csv"
    ]
    rng.shuffle(lines)
    return lines
