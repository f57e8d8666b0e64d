"""Small versions of the feed's tables, populated with edge cases.

All data here is synthetic, including the deliberately corrupted text.
"""

import math
import random
from datetime import datetime, timedelta

from hourmill import loans
from hourmill.clock import hour_folder
from tests.support import HEADER, applicant_row, csv_line, landing_row

# The last hour falls in a daylight saving gap in the test session's time zone.
HOURS = [
    "2022123117",
    "2022123123",
    "2023010100",
    "2023010109",
    "2023010110",
    "2023031202",
]

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "NA",
        " NA ",
        "BANANA",
        "na",
        "N/A",
        "NaN",
        "Inf",
        "-Infinity",
        "null",
        "?",
    ),
    *(
        "y",
        "N",
        " 1 ",
        "2",
        "true",
        "1.0",
        "+4",
        "007",
        "-0",
        "-0.0",
        "5.",
        ".5",
        ".",
        "+",
        "e5",
    ),
    *(
        "2.5",
        "-2.5",
        "0.49",
        "1e+05",
        "2.4E3",
        "3.2e-05",
        "1e",
        "1e+60",
        "0e99",
        "1e-99999",
    ),
    *(
        "1e2147483647",
        "2147483647",
        "2147483647.5",
        "-2147483648",
        "3000000000",
        "98",
        "-1",
        "0",
    ),
    *(
        "5,400",
        "45%",
        "1d",
        "1f",
        "0x10",
        "1 2",
        "7\t",
        "\u00a07",
        "４２",
        "不明",
        'a "b"',
        "9" * 400,
    ),
]
EDGE_CASE_RATIOS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.125,
    1.0,
    1e-30,
    29110.0,
]
EDGE_CASE_COUNTS = [None, 0, 0, -1, -11, 9, 10, 11, 13, 25, 98, 121]

INVALID_PARTITION_PATHS = [
    "incoming",
    "yyyy=2023/mm=01/dd=01",
    "yyyy=2023/mm=1/dd=01/hh=09",
    "yyyy=2023/mm=02/dd=30/hh=09",
    "yyyy=2023/mm=01/dd=01/hh=24",
    "yyyy=2023/mm=01/dd=01/hh=091",
    "YYYY=2023/MM=01/DD=01/HH=09",
    "old/yyyy=2023/mm=01/dd=01/hh=09",
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the edge-case rows of every table, keyed by table name."""
    rng = random.Random(11)
    return {
        "loan_landing": _make_landing_rows(rng),
        "loan_applicants": _make_applicant_rows(rng),
        "csv_lines": _make_line_rows(rng),
        "landing_files": _make_listing_rows(),
        "clock_ticks": _make_tick_rows(),
        "queue_markers": _make_marker_rows(),
        "load_runs": _runs(),
        "events": _make_event_rows(),
    }


def _make_timestamp(hour: str, minutes: float = 0, microseconds: int = 0) -> datetime:
    offset = timedelta(minutes=minutes, microseconds=microseconds)
    return datetime.strptime(hour, "%Y%m%d%H") + offset


def _hour_for_file(file_id: int) -> str:
    return HOURS[file_id % len(HOURS)]


def _make_landing_rows(rng: random.Random) -> list[tuple]:
    rows = [
        landing_row(3, index, _hour_for_file(3), **dict.fromkeys(loans.FIELDS, text))
        for index, text in enumerate([None, "7\n", *EDGE_CASE_TEXTS])
    ]
    for file_id in range(4, 24):
        for row_no in [*range(1, 9), 8, None]:
            edge_case_values = (
                {rng.choice(loans.FIELDS): rng.choice(EDGE_CASE_TEXTS)}
                if file_id % 4
                else {}
            )
            rows.append(
                landing_row(
                    file_id, row_no, _hour_for_file(file_id), **edge_case_values
                )
            )
    # Files 31 and 32 are duplicates of file 30; the others are near-duplicates.
    overrides_by_file = {
        30: [{"age": None}, {"age": "1"}, {"age": "1"}],
        31: [{"age": "1"}, {"age": None}, {"age": "1"}],
        32: [{"age": "1"}, {"age": "1"}, {"age": None}],
        33: [{"age": None}, {"age": None}, {"age": "1"}],
        34: [{"age": ""}, {"age": "1"}, {"age": "1"}],
    }
    for file_id, overrides in overrides_by_file.items():
        rows += [
            landing_row(file_id, None, _hour_for_file(file_id), **override)
            for override in overrides
        ]
    invalid_hours = ["2023023009", "2023010124", "202301019", ""]
    return rows + [
        landing_row(40 + index, 1, hour) for index, hour in enumerate(invalid_hours)
    ]


def _make_applicant_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for file_id in range(4, 16):
        hour = (
            "2022010100"
            if _hour_for_file(file_id) == HOURS[0]
            else _hour_for_file(file_id)
        )
        for row_no in [*range(1, rng.choice([4, 8, 30])), None]:
            values = {
                "serious_dlqin2yrs": rng.choice([True, False, False, None]),
                "revolving_utilization": rng.choice(
                    [*EDGE_CASE_RATIOS, *[rng.random()] * 12]
                ),
                "debt_ratio": rng.choice(
                    [0.5, 0.5000001, 0.50001, rng.lognormvariate(0, 2)]
                ),
                "monthly_income": rng.choice([None, 5000, -2750, rng.randrange(20000)]),
                "age": rng.choice([*EDGE_CASE_COUNTS, *[rng.randrange(20, 90)] * 12]),
                **{
                    name: rng.choice(EDGE_CASE_COUNTS)
                    for name in ("late_30_59", *loans.COUNTED_FIELDS)
                },
            }
            overrides = values if row_no is None or row_no > 2 else {}
            rows += [applicant_row(file_id, row_no, hour, **overrides)] * rng.choice(
                [1, 1, 1, 3]
            )
    return [
        *rows,
        applicant_row(1, None, HOURS[1], **dict.fromkeys(loans.FIELDS)),
        applicant_row(1, 1, "", late_30_59=2**31 - 1, real_estate_loans=-(2**31)),
        applicant_row(1, 1, " hour 9/x=%41", debt_ratio=math.nan),
    ]


def _make_line_rows(rng: random.Random) -> list[tuple]:
    def quote_field(text: str) -> str:
        return '"' + text.replace('"', '\\"') + '"'

    column_names = list(loans.HEADER_NAMES)
    headers = [
        HEADER,
        "\ufeffrow_no," + ", ".join(column_names).lower(),
        "," + ",".join(reversed(column_names)),
        "," + ",".join(column_names[:-1]),
        HEADER + ",age,",
        csv_line(1),
        "",
        None,
    ]
    edge_case_lines = [
        *("", "   ", "\t", "#remark", "end of export", ",", "," * 11, '""', HEADER),
        *(
            csv_line(1) + suffix
            for suffix in (",", ',""', ',"north, annex"', ",x" * 30_000)
        ),
        *(
            csv_line(row_no)
            for row_no in ("", '""', '"7"', "+7", " 7", "r7", "7.0", "７", 2**63)
        ),
        csv_line(1, age='"back\\\\"'),
        csv_line(1).rpartition(",")[0],
        *(
            csv_line(2, **{rng.choice(loans.FIELDS): quote_field(text)})
            for text in EDGE_CASE_TEXTS
        ),
    ]
    files = [
        (hour_folder(HOURS[3]), HEADER, edge_case_lines),
        (hour_folder("2024022923"), HEADER, [" "]),
    ]
    for index, header in enumerate(headers):
        lines = [csv_line(1), *rng.sample(edge_case_lines, 9), csv_line(1)]
        files.append((hour_folder(_hour_for_file(index)), header, lines))
    files += [
        (folder, HEADER, [csv_line(1), "1,2"]) for folder in INVALID_PARTITION_PATHS
    ]
    return [
        (file_id, line_no, f"{folder}/part {file_id}.csv", text)
        for file_id, (folder, header, lines) in enumerate(files, start=-1)
        for line_no, text in enumerate([header, *lines], start=1)
        if text is not None
    ]


def _make_listing_rows() -> list[tuple]:
    file_names = [
        "a.csv",
        "B.CSV",
        "données 1.csv",
        "a.csv",
        "a.csv.tmp",
        "a.csv",
        "a.csv\n",
    ]
    delays = [
        (-1, 0),
        (30, 0),
        (60, -1),
        (60, 0),
        (65, 0),
        (65, 1),
        (70, 0),
        (70, 1),
        (3000, 999),
    ]
    rows = [
        (
            file_id,
            f"{hour_folder(_hour_for_file(file_id))}/{file_names[file_id % len(file_names)]}",
            _make_timestamp(
                _hour_for_file(file_id), *delays[file_id // len(HOURS) % len(delays)]
            ),
            file_id * 10,
        )
        for file_id in range(5, 120)
    ]
    return rows + [
        (200 + i, f"{f}/a.csv", _make_timestamp(HOURS[3], i), 0)
        for i, f in enumerate(INVALID_PARTITION_PATHS)
    ]


def _make_tick_rows() -> list[tuple]:
    times = [
        *("2023-01-01T00:00:03Z", "2023-01-01T10:00:00Z", "2023-01-01T10:59:59Z"),
        *("2023-01-01T05:00:00Z", "2023-03-12T02:00:00Z", "2023-03-12T03:00:00Z"),
        *(
            None,
            "",
            "now",
            "2023010111",
            "2023-01-01 11:00:00",
            "2023-01-01T11:00:00.5Z",
        ),
        *(
            " 2023-01-01T11:00:00Z",
            "2023-01-01T11:00:00Z\n",
            "2023-01-01T11:00:00+09:00",
        ),
        *("2023-02-30T10:00:00Z", "2023-01-01T24:00:00Z", "2023-01-01T11:59:60Z"),
    ]
    rows = [
        (f"tick{index}", time, _make_timestamp(HOURS[0], index))
        for index, time in enumerate(times)
    ]
    return rows + rows[:2]


def _make_marker_rows() -> list[tuple]:
    keys = [
        *(
            "queue/2023010109",
            "queue/redo/2023010109",
            "2023010110",
            "queue/2023010111",
        ),
        *(
            "queue/2023031202",
            "queue/",
            "queue/2022010100/",
            "queue/2022023010",
            "queue/20220101",
        ),
        *(
            "queue/2022010124",
            "queue/ 2022010100",
            "queue/2022010100.bak",
            "queue/２022010100",
        ),
    ]
    return [(key, _make_timestamp(HOURS[3], -index)) for index, key in enumerate(keys)]


def _runs() -> list[tuple]:
    runs = [
        (HOURS[1], 65, 300, "loaded"),
        (HOURS[1], 70, 75.5, "loaded"),
        (HOURS[1], 70, 74, "loaded"),
        (HOURS[1], 4000, None, "loaded"),
        (HOURS[2], 65, 66, "empty"),
        (HOURS[2], 65, None, None),
        (HOURS[3], 65, 66, "failed"),
        (HOURS[3], 70, 71, "LOADED"),
        (HOURS[5], 65, 125, "loaded"),
    ]
    return [
        (
            run_id,
            hour,
            1,
            _make_timestamp(hour, start),
            end and _make_timestamp(hour, end),
            outcome,
        )
        for run_id, (hour, start, end, outcome) in enumerate(runs)
    ]


def _make_event_rows() -> list[tuple]:
    times = [
        None,
        *(_make_timestamp(hour, 60, offset) for hour in HOURS for offset in (-1, 0, 0)),
    ]
    return [(index // 2, time, None) for index, time in enumerate(times)]
