"""A small edge-case dataset with many ties, rounding midpoints, hot keys and malformed values.

All names, files and model replies are synthetic test data, including the corrupted ones.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

from careratio.config import MEASURE_CONDITIONS
from careratio.schemas import EXPECTED, PREDICTED, RATIO, RAW

_START_TIME = datetime(2025, 12, 31, 23, 50, tzinfo=UTC)

_EDGE_CASE_IDS = [
    *("10001.0", " 010002\t", "+10003", "1.0004e4", "-7", "0", "0.0e5", "4294967297"),
    *(
        "9007199254740992",
        "9007199254740993.0",
        "9223372036854775807",
        "9223372036854775808",
    ),
    *("10001.5", "1e-5", "010001F", "N/A", "", " ", None),
]

_VALUES_BY_COLUMN = {
    "facility_name": [
        *(
            "O'ELM-WEST 3RD",
            "  st. mary's\t",
            "\xa0HÔPITAL D’ÉTOILE\u3000",
            "TWO  SPACES - (A)",
        ),
        *(
            'THE "OAKS", INC',
            "LINE\nBREAK",
            "CR\r\nLF",
            "BACK\\SLASH\\",
            "#1",
            "X" * 2000,
        ),
        *(" ", "", "null", None),
    ],
    "state": ["CA"] * 6
    + ["TX", "NY", "WY", "ca", "CA ", "PR", "NA", "All States", 'É,"', None],
    "measure_name": [*MEASURE_CONDITIONS] * 4
    + ["READM-30-XX", "readm-30-hf-hrrp", "N/A", None],
    "number_of_discharges": [
        "100",
        "25",
        "930.0",
        "1e2",
        "0",
        "-5",
        "1,204",
        "N/A",
        None,
    ],
    "footnote": ["5", "NA", None],
    RATIO: [
        *(
            "1",
            "1.0",
            "1.2",
            "1.2000001",
            "0",
            "-0",
            "5",
            "5.0001",
            "-0.25005",
            "0.4",
            "1.6",
        ),
        *(
            "1.00005",
            "1.00015",
            "0.99995",
            "1.20005",
            "1.0006",
            "1.30015",
            "1.123456789",
        ),
        *("+1.5", ".97", "3.", "1.25E0", " 1.7\t", "1.7", "1.7", "250.5", "1e-7"),
        *(
            "1.02d",
            "inf",
            "1e999",
            "NaN",
            "1.1\n",
            "Not Available",
            "N/A",
            "N/A",
            " ",
            None,
        ),
    ],
    PREDICTED: ["16.0008", "15.9992", "12.345", "12.355", "20", "9.5%", "N/A", None],
    EXPECTED: ["16", "16.0000", "8.005", "12.5", "0", "-3.125", "N/A", None],
    "number_of_readmissions": ["15", "11.0", "Too Few to Report", "<11", None],
    "start_date": [
        "07/01/2021",
        "7/1/2021",
        "2021-07-01",
        "2021-7-1",
        "02/30/2021",
        "n/a",
        None,
    ],
    "end_date": [
        "06/30/2024",
        "2/29/2024",
        "2/29/2023",
        " 06/30/2024",
        "13/01/2024",
        "1/1/1500",
    ],
}

_REPLY_TEXTS = [
    "Insight: Above the nation. Rising.\nRecommendation: Call patients.",
    " Insight: a Recommendation: b Recommendation: c\xa0",
    "Recommendation: swapped\r\nInsight: last",
    'Hello. **Insight:** "quoted", Insight: twice **Recommendation:** \\',
    "Insight:Recommendation:",
    "insight: lower case recommendation: too",
    "Insight: cut o",
    "",
    " \n",
    None,
]


def _random_facility_id(rng):
    if rng.random() < 0.15:
        return rng.choice(_EDGE_CASE_IDS)
    return f"{rng.randrange(10001, 10120):06d}"


def _random_row(rng):
    row = {name: rng.choice(values) for name, values in _VALUES_BY_COLUMN.items()}
    if rng.random() < 0.5:
        row[RATIO] = f"{rng.gauss(1, 0.15):.4f}"
    if rng.random() < 0.6:
        row["facility_name"] = f"CLINIC {rng.randrange(2500)}"
    return {"facility_id": _random_facility_id(rng), **row}


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_corrections(rng):
    for correction_id in range(400):
        issued_at = _START_TIME + timedelta(
            minutes=rng.randrange(60), days=rng.randrange(2)
        )
        delay = timedelta(hours=24, microseconds=rng.choice([-(10**9), 0, 1]))
        row = _random_row(rng)
        if correction_id % 3 == 0:
            hot_key_ratio = rng.choice(["1.3", "1.30", "0.9", "N/A"])
            row |= {
                "facility_id": "10001",
                "measure_name": "READM-30-HF-HRRP",
                RATIO: hot_key_ratio,
            }
        yield row | {
            "correction_id": correction_id,
            "issued_at": issued_at if rng.random() < 0.95 else None,
            "received_at": issued_at + delay,
            "change_type": rng.choice(
                ["upsert"] * 9 + ["delete"] * 3 + ["UPSERT", "hold", None]
            ),
        }


def _generate_requests(rng):
    for request_id in range(300):
        yield {
            "request_id": request_id,
            "requested_at": _START_TIME + timedelta(seconds=4 * request_id),
            "state_choice": rng.choice(
                ["All States"] * 4 + ["CA", "ca", "NA", "ZZ", None]
            ),
            "condition_choice": rng.choice(
                ["All Conditions"] * 4 + ["COPD", "copd", None]
            ),
            "tier_choice": rng.choice(
                ["All Tiers"] * 3 + ["HIGH", "LOW", "high", None]
            ),
            "facility_id": "10001" if request_id % 3 == 0 else _random_facility_id(rng),
            "insight_condition": rng.choice([*MEASURE_CONDITIONS.values(), None]),
        }


def _generate_replies(rng):
    for reply_id in range(700):
        request_id = rng.choice([None, None, 7, rng.randrange(310), rng.randrange(310)])
        latency = rng.choice([-0.000001, 0, 1.5, 1.5, 40, 300, 300.000001, 900])
        yield {
            "reply_id": reply_id,
            "request_id": request_id,
            "replied_at": _START_TIME
            + timedelta(seconds=4 * (request_id or 0) + latency),
            "facility_id": _random_facility_id(rng),
            "condition_name": rng.choice([*MEASURE_CONDITIONS.values(), None]),
            "reply_text": rng.choice(_REPLY_TEXTS),
            "error_message": rng.choice([None] * 6 + ["rate limit", ""]),
        }


def _random_file_content(rng):
    columns = rng.sample(list(RAW), len(RAW))
    columns = rng.choice(
        [columns] * 3
        + [
            [name for name in columns if name != "footnote"],
            columns[1:],
            [*columns, "x", "state"],
        ]
    )
    format_header = rng.choice(
        [str, str.upper, lambda name: f" {name.replace('_', ' ').title()}\t"]
    )
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO(newline="")
    buffer.write(rng.choice(["", "\ufeff", line_end]))
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
    writer.writerow(map(format_header, columns))
    for row in _with_duplicates(
        rng, [_random_row(rng) for _ in range(rng.choice([0, 1, 12, 45]))]
    ):
        remaining = dict(row)
        fields = [remaining.pop(name, "extra") for name in columns]
        writer.writerow(
            rng.choice([fields] * 8 + [fields[:4], [*fields, ""], [], [""]])
        )
    return rng.choice([buffer.getvalue(), buffer.getvalue().removesuffix(line_end)])


def _generate_landed_files(rng):
    contents = ["", "\ufeff", "\r\n\n", "<html>\n<p>Not found</p>\n"]
    contents += [_random_file_content(rng) for _ in range(14)]
    files = [
        (f"extract_{index % 9}.csv", content) for index, content in enumerate(contents)
    ]
    files += [*files[-4:], ("renamed.csv", contents[-1])]
    for file_id, (name, content) in enumerate(files):
        yield {
            "file_id": file_id,
            "file_name": name,
            "landed_at": _START_TIME,
            "content": content,
        }


def generate_tables(seed=1):
    """Generate rows for every input table that grows with scale, keyed by table name."""
    rng = random.Random(seed)
    history = [
        _random_row(rng) | {"fiscal_year": rng.randrange(2021, 2026)}
        for _ in range(2500)
    ]
    return {
        "readmissions_raw": _with_duplicates(
            rng, [_random_row(rng) for _ in range(600)]
        ),
        "readmissions_history": _with_duplicates(rng, history),
        "readmission_corrections": _with_duplicates(
            rng, list(_generate_corrections(rng))
        ),
        "dashboard_requests": _with_duplicates(rng, list(_generate_requests(rng))),
        "model_replies": _with_duplicates(rng, list(_generate_replies(rng))),
        "landed_files": list(_generate_landed_files(rng)),
    }
