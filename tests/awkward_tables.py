"""Small tables in which nearly every row is a special case. All of it is made up for the tests.

Values are drawn from very few choices around both clock changes and the start of the study, so that ties,
conflicts, blanks and overlaps are common rather than rare.
"""

import random
import tarfile
from datetime import datetime, timedelta

from meterloom import schemas
from meterloom.layouts import LAYOUTS
from tests.builders import make_exchange_line, make_tar_bytes, write_rows, compress_zstd

DATASETS = {
    "exchange_lines": schemas.EXCHANGE_LINES,
    "meter_records": schemas.METER_LINES,
    "candidate_lines": schemas.METER_LINES,
    "meter_readings": schemas.READINGS,
    "meter_series": schemas.SERIES,
    "series_files": schemas.SERIES_FILES,
    "series_archives": schemas.SERIES_ARCHIVES,
    "supply_contracts": schemas.METADATA,
}

METERS = [
    "0012",
    "12",
    "a1",
    "A1",
    " a1",
    "a1 ",
    "ñ€",
    "\U0001f50c",
    "Ａ",
    'q,"%41+',
    "x/../y",
    "NA",
    "#7",
    "z" * 300,
]
METERS += [f"m{i}" for i in range(10)]
STARTS = [
    datetime(2021, 3, 28),
    datetime(2021, 5, 31, 21),
    datetime(2021, 10, 31),
    datetime(2022, 3, 27),
]
TYPES = [*LAYOUTS, "F5D", "F5D", "P1D", "P1D", "A5D"]
ENERGIES = [
    "250",
    "250.0",
    "0250",
    "0.25",
    "750",
    "2000",
    "2",
    "1",
    "333.3",
    "0",
    "-0",
    "-5",
    "",
    "0.000001",
]
INVALID_NUMBERS = [
    "ERR",
    "1,5",
    "1e3",
    "+1",
    ".5",
    "5.",
    " 5",
    "NaN",
    "1234567890",
    "٣",
    "5d",
]
INVALID_TIMESTAMPS = [
    "2021/06/01 24:00",
    "2021/02/30 01:00",
    "21/06/01 01:00",
    "2021-06-01 01:00",
    "2021/06/01 1:0:60",
    "",
]
KWH_VALUES = [
    0.0,
    -0.0,
    0.0005,
    0.001,
    0.009,
    0.1234,
    0.25,
    0.251,
    3.45,
    5.0,
    -0.2,
    None,
    float("nan"),
]


def write_edge_case_tables(folder, seed=0):
    rng = random.Random(seed)
    tables = {
        "exchange_lines": _random_exchange_rows(rng),
        "meter_records": _random_meter_lines(rng, _random_record),
        "candidate_lines": _random_meter_lines(rng, _random_candidate_line),
        "meter_readings": [row[:4] for row in _random_readings(rng, repeats=0.02)],
        "meter_series": _random_readings(rng, repeats=0.2),
        "series_files": _random_series_files(rng),
        "series_archives": _random_archives(rng),
        "supply_contracts": [_random_contract(rng) for _ in range(400)] * 2,
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_rows(f"{folder}/{name}.parquet", DATASETS[name], rows)
    return str(folder)


def write_empty_tables(folder):
    for name, dataset in DATASETS.items():
        write_rows(f"{folder}/{name}.parquet", dataset, [])
    return str(folder)


def _maybe_edge_case(rng, probability, edge_cases, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _get_start_time(meter):
    return STARTS[METERS.index(meter) % len(STARTS)]


def _random_slash_timestamp(rng, meter):
    time = _get_start_time(meter) + timedelta(
        weeks=rng.choice([0, 0, 1, 3]), hours=rng.randrange(5)
    )
    minute = _maybe_edge_case(rng, 0.02, [15, 30], 0)
    unpadded = f"{time.year}/{time.month}/{time.day} {time.hour}:{minute}"
    return _maybe_edge_case(rng, 0.1, [unpadded], f"{time:%Y/%m/%d %H}:{minute:02}")


def _random_exchange_line(rng, file_type, meter):
    """Generate an exchange line. Every fifth meter may have invalid fields, and every third incorrect flags."""
    error_rate = 0.03 * (METERS.index(meter) % 5 == 4)
    time = _maybe_edge_case(
        rng, error_rate, INVALID_TIMESTAMPS, _random_slash_timestamp(rng, meter)
    )
    flag = _maybe_edge_case(
        rng, 0.2 * (METERS.index(meter) % 3 == 0), ["0", "2", "-1", "01"], "1"
    )
    consumption = rng.choice(ENERGIES)
    dcm = rng.choice(["1", "1.0", "2", "10", "-1", ""])
    line = make_exchange_line(
        file_type,
        meter,
        (
            time
            if file_type.endswith("5D")
            else _maybe_edge_case(rng, 0.1, [f"{time}:7", f"{time}:59"], time)
        ),
        _maybe_edge_case(rng, error_rate, ["", "V", "1.0"], flag),
        _maybe_edge_case(rng, error_rate, INVALID_NUMBERS, consumption),
        rng.choice(["0", "0", "7", ""]),
        _maybe_edge_case(rng, error_rate, INVALID_NUMBERS, dcm),
    )
    truncated = ";".join(line.split(";")[: rng.randrange(1, 8)])
    edge_cases = [
        "",
        "   ",
        truncated,
        f"{truncated}  ",
        f"{line}  ",
        line[len(meter) :],
        line + "x;" * 50,
    ]
    return _maybe_edge_case(rng, 0.1, edge_cases, line)


def _random_exchange_rows(rng):
    files = {"P5D_blank.0": ["", ""], "F1_spaces.0": [" "]}
    for file_no in range(70):
        file_type = rng.choice(TYPES)
        name = f"{file_type}_{file_no}.0"
        edge_cases = [
            name.lower(),
            f"{name}.tmp",
            f"{name}\n",
            f"X{name}",
            f"{file_type}_;é {file_no}.12",
        ]
        lines = [
            _random_exchange_line(rng, file_type, rng.choice(METERS))
            for _ in range(rng.randrange(1, 30))
        ]
        files[_maybe_edge_case(rng, 0.15, edge_cases, name)] = lines
        if rng.random() < 0.3:
            files[f"{file_type}_{file_no}.1"] = rng.choice(
                [lines, lines, lines[::-1], lines * 2, lines[:2]]
            )
    rows = []
    for name, lines in files.items():
        step = rng.choice([1, 1, 9000])
        received_at = datetime(2021, 10, 31, 2) + timedelta(days=rng.randrange(4))
        for i, line in enumerate(lines):
            rows.append(
                (
                    name,
                    i * step - 3,
                    received_at + timedelta(days=_maybe_edge_case(rng, 0.1, [1], 0)),
                    line,
                )
            )
    return rows


def _random_meter_lines(rng, make_line):
    return [
        (meter, 3 * i, make_line(rng, meter))
        for meter in METERS
        for i in range(rng.randrange(40))
    ]


def _random_record(rng, meter):
    file_type = rng.choice(TYPES)
    return f"old.0;{_maybe_edge_case(rng, 0.05, ['p5d', 'X'], file_type)};{_random_exchange_line(rng, file_type, meter)}"


def _random_candidate_line(rng, meter):
    types = rng.sample(TYPES, 2)
    entries = [
        f"{rng.choice(types)};{rng.choice(ENERGIES)};{rng.choice(['0', ''])};{rng.choice(['1', '2', '10', ''])}"
        for _ in range(_maybe_edge_case(rng, 0.02, [30, 3000], rng.randrange(1, 5)))
    ]
    entries[-1] = _maybe_edge_case(
        rng, 0.05, ["f5d;1;1;1", "F5D;ERR;1;1", "F5D;1;1;1 ", "F5D;1;1"], entries[-1]
    )
    count = _maybe_edge_case(
        rng, 0.1, [0, -1, 1, len(entries) + 1, 999999999, "x", ""], len(entries)
    )
    prefix = f"{_maybe_edge_case(rng, 0.05, INVALID_TIMESTAMPS, _random_slash_timestamp(rng, meter))};{_maybe_edge_case(rng, 0.03, ['', 'V'], 1)};{count}"
    return _maybe_edge_case(
        rng,
        0.02,
        ["", prefix],
        ";".join([prefix, *entries]) + ";" * rng.choice([0, 40]),
    )


def _random_readings(rng, repeats):
    rows = []
    for meter in METERS:
        values = _maybe_edge_case(
            rng, 0.3, [[None], [0.0, 0.001, None], [0.0, 0.001, 0.009]], KWH_VALUES
        )
        for day in rng.sample([0, 1, 2, 3, 7, 8, 21, 35], rng.randrange(1, 7)):
            for hour in rng.sample(range(24), rng.choice([1, 3, 24])):
                offset = _maybe_edge_case(
                    rng,
                    0.03,
                    [timedelta(minutes=30), timedelta(microseconds=1)],
                    timedelta(),
                )
                time = _get_start_time(meter) + timedelta(days=day, hours=hour) + offset
                for _ in range(_maybe_edge_case(rng, repeats, [2, 3], 1)):
                    rows.append(
                        (
                            meter,
                            time,
                            rng.randrange(2),
                            rng.choice(values),
                            rng.choice([0, 0, 0, 1, 2]),
                        )
                    )
    return rows


def _random_series_csv(rng):
    edge_cases = [
        "",
        "2021-06-01T01:00:00.123456,1,,1",
        "2021-06-01 01:00:00.1234567,1,1,1",
        "2021-6-1 01:00:00,1,1,1",
        "2021-06-01 24:00:00,1,1,1",
        "2021-02-30 01:00:00,1,1,1",
        "2021-06-01 01:00:00,1,nan,1",
        "2021-06-01 01:00:00,1,1,1,",
        "2021-06-01 01:00:00,1,1,1 ",
        "2021-06-01 01:00:00,,1,1",
        '2021-06-01 01:00:00,1,"1",1',
        "2021-06-01 01:00:00,1,1",
    ]
    valid_lines = [
        f"{rng.choice(STARTS) + timedelta(hours=hour)},1,{rng.choice(ENERGIES)},0"
        for hour in range(6)
    ]
    header = rng.choice(["index,fl,kWh,imp", "﻿index,fl,kWh,imp", "", valid_lines[0]])
    newline = rng.choice(["\n", "\r\n"])
    lines = [
        header,
        *[_maybe_edge_case(rng, 0.3, edge_cases, line) for line in valid_lines],
    ]
    return _maybe_edge_case(
        rng, 0.1, ["", header], newline.join(lines) + rng.choice(["", newline])
    )


def _random_series_files(rng):
    suffixes = [".csv", ".v2.csv", ".CSV", ".csv.bak"]
    names = [
        meter + suffix
        for meter in [*METERS, "", ".hidden"]
        for suffix in rng.sample(suffixes, 2)
    ]
    return [(name, _random_series_csv(rng)) for name in names]


def _random_archives(rng):
    archives = [
        ("not-zstd.tar.zst", b"<html>"),
        ("nothing.tar.zst", b""),
        ("not-tar.tar.zst", compress_zstd(b"text" * 500)),
    ]
    for i in range(12):
        members = []
        for _ in range(rng.randrange(12)):
            folder = _maybe_edge_case(
                rng, 0.3, ["/", "../", "d/../", "d../", "", "./"], "d/"
            )
            name = (
                folder
                + rng.choice(METERS[: i + 3])
                + _maybe_edge_case(rng, 0.2, [".CSV", ".v2.csv", ""], ".csv")
            )
            special_types = [tarfile.DIRTYPE, tarfile.SYMTYPE, tarfile.LNKTYPE]
            members.append(
                (
                    name,
                    _maybe_edge_case(rng, 0.15, special_types, _random_series_csv(rng)),
                )
            )
        payload = compress_zstd(
            make_tar_bytes(
                members, rng.choice([tarfile.PAX_FORMAT, tarfile.GNU_FORMAT])
            )
        )
        archives.append(
            (
                f"release-{i}.tar.zst",
                _maybe_edge_case(rng, 0.15, [payload[:-1]], payload),
            )
        )
    return archives


def _random_contract(rng):
    invalid_dates = [
        "NA",
        "",
        None,
        "2022-06",
        "31/02/2022",
        "2022/06/15",
        " 2022-06-15",
        "15/06/22",
    ]
    start_dates = [
        "2019-03-15",
        "15/3/2019",
        "2021-06-01",
        "2021-6-2",
        "01/11/2021",
        "2022-03-28",
        "2023-06-02",
    ]
    end_dates = [
        "2021-03-29",
        "1/6/2021",
        "2021-10-31",
        "2022-05-31",
        "2022-06-01",
        "01/06/2023",
        "2024-06-01",
    ]
    return (
        _maybe_edge_case(rng, 0.1, [None, "", "no-readings"], rng.choice(METERS[:-2])),
        _maybe_edge_case(rng, 0.15, invalid_dates, rng.choice(start_dates)),
        _maybe_edge_case(
            rng,
            0.15,
            [*invalid_dates, "9999-12-31", "3020-03-02"],
            rng.choice(end_dates),
        ),
        _maybe_edge_case(
            rng, 0.4, ["97", "98100", "9699", "9900", "4711", "NA", "", None], "9820"
        ),
        _maybe_edge_case(
            rng, 0.4, ["1001", "ab12", "48001 ", "123456", "NA", None], "01001"
        ),
        _maybe_edge_case(
            rng, 0.4, ["3.450", "4.6", "0", "-0", "3,45", "4.6 kW", "NA", None], "3.45"
        ),
        *[_maybe_edge_case(rng, 0.05, ["4.6", ""], "NA") for _ in range(5)],
        _maybe_edge_case(
            rng,
            0.3,
            [
                " 2.0td ",
                'old, "night" \\ rate',
                "two\nlines",
                "a\r\nb",
                " ",
                "NA",
                None,
            ],
            "2.0TD",
        ),
    )
