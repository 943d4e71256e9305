"""Edge-case rows. All data is synthetic, including the malformed files and response bodies."""

import json
from datetime import timedelta
from decimal import Decimal
from math import nan

from tests.support import at, day, loaded

EARLY, MIDDLE, LATE = map(
    loaded, ["2023-12-30 01:00", "2024-03-11 01:00", "2024-06-20 01:00"]
)
HOME = "Quenvarra Basin"
ODD_SITE = "O'Ddity, «Süd»"

MINES = [
    (901, "OD1", "Odd One", ODD_SITE, "Active", *EARLY),
    (901, "OD1", "Odd One", ODD_SITE, "Maintenance", *MIDDLE),
    (901, "OD1", "Odd One", ODD_SITE, "Maintenance", *MIDDLE),
    (901, "OD1", "Odd One", ODD_SITE, "Active", *LATE),
    (902, "OD1", "Odd One", ODD_SITE + " ", "active", *MIDDLE),
    # Out-of-order update: an older version arrives last.
    (902, "OD2", "", HOME, "Closed", LATE[0], EARLY[1]),
]

LOGS = [
    # Updated to a different mine and month, then moved back with NaN and null measures.
    (90001, day("2023-12-29"), 901, "Day", 100.0, 4.0, *EARLY),
    (90001, day("2024-03-10"), 902, "Night", -5.0, 4.0, *MIDDLE),
    (90001, day("2024-03-10"), 902, "Night", -5.0, 4.0, *MIDDLE),
    (90001, day("2023-12-29"), 901, "Day", nan, None, *LATE),
    # An update changes the date, leaving the original date with no logs.
    (90002, day("2023-12-28"), 901, " DAY ", 50.0, nan, *EARLY),
    (90002, day("2024-03-09"), 901, "day\t", 50.0, 6.0, *LATE),
    # Out-of-order update: an older version arrives last, for a date with no other logs.
    (90003, day("2024-03-09"), 901, "NIGHT", 0.0, 5.0, *MIDDLE),
    (90003, day("2024-03-01"), 901, "NIGHT", -70.0, 5.0, LATE[0], EARLY[1]),
    # Unknown mine ID, on a date with no weather data.
    (90004, day("2021-12-31"), 999, "", -1.0, 3.0, *EARLY),
    (90005, day("2022-01-01"), 999, "Night", -0.0, 3.0, *EARLY),
    # Loaded just before and exactly at the month-end close cutoff.
    (
        90006,
        day("2024-02-29"),
        902,
        "Day",
        10.0,
        3.5,
        *loaded("2024-03-01 23:59:59.999999"),
    ),
    (90007, day("2024-02-29"), 902, "Day", 20.0, None, *loaded("2024-03-02 00:00")),
    # The local load time falls in New York's daylight saving time (DST) gap.
    (90008, day("2024-03-08"), 901, "Day", None, 3.0, *loaded("2024-03-09 19:30:00.7")),
]

READINGS = [
    ("odd", at("2024-03-09 18:00"), "active", None, *MIDDLE, 1),
    # One reading exactly six hours later, at midnight, then one in New York's DST gap.
    ("odd", at("2024-03-10 00:00"), "active", 7.5, *MIDDLE, 2),
    ("odd", at("2024-03-10 02:30"), None, 7.5, *MIDDLE, 3),
    ("odd", at("2024-03-10 03:15"), None, -1.0, *MIDDLE, 4),
    ("odd", at("2024-03-10 09:15:00.000001"), None, nan, *MIDDLE, 5),
    ("odd", at("2024-03-12 23:00"), "maintenance", None, *LATE, 1),
    ("odd", at("2024-05-01 01:00"), "maintenance", nan, *LATE, 2),
    # Duplicated in one load; a correction then nulls the fuel value forward-filled to a later day.
    ("odd ", at("2023-12-29 10:00"), "idle", 1.0, *EARLY, 1),
    ("odd ", at("2023-12-29 10:00"), "idle", 2.0, *EARLY, 2),
    ("odd ", at("2023-12-29 10:00"), "idle", 2.0, *EARLY, 2),
    ("odd ", at("2024-03-08 01:00"), "Active", None, *MIDDLE, 6),
    ("odd ", at("2023-12-29 10:00"), "", None, *LATE, 3),
    # A late-arriving reading merges two sessions across a month boundary.
    ("", at("2024-02-29 20:00"), "active", 0.0, *MIDDLE, 7),
    ("", at("2024-03-01 07:00"), "active", -0.0, *MIDDLE, 8),
    ("", at("2024-03-01 01:30"), "active", 3.0, *LATE, 4),
    (None, at("2024-03-10 01:00"), "active", 1.0, *MIDDLE, 9),
    ("odd", None, "active", 1.0, *MIDDLE, 10),
]

WEATHER_ENTRIES = [
    ("2024-03-09T00:00", 20.0, 0.05, *MIDDLE),
    ("2024-03-09T12:00", nan, 0.05, *MIDDLE),
    ("2024-03-09T12:00", nan, 0.05, *MIDDLE),
    ("2023-12-29", 25.0, 9.0, *EARLY),
    ("2023-12-29", None, nan, *LATE),
    ("2024-03-08", 25.0, 30.0, *LATE),
    (" 2024-03-01", 1.0, 1.0, *LATE),
    ("2023-02-29", 1.0, 1.0, *LATE),
    ("2024-3-1", 1.0, 1.0, *LATE),
    ("2024", 1.0, 1.0, *LATE),
]

HEADER = "timestamp,equipment_id,status,fuel_consumption"
CSV_TEXTS = [
    f'{HEADER}\r\n2024-03-10 02:30:00,odd,"a ""b"", c",7\r\n\r\n2024-07-01 00:00:00.5, x ,"",NaN',
    f"{HEADER}\n2024-03-10 02:30:00,odd,,\n2024-07-01 24:00:00,a,b,1\n2024-07-01T01:00:00,a,b,1\n",
    f'{HEADER}\n2024-07-01 01:00:00.1234567,a,b,1\n2024-07-01 01:00:00,a,b, 1\n,,,\n"","","",""',
    'count,ratio,flag,seen,,"a,b"\n-1,1,TRUE,2024-03-10 02:30:00,,x\n2,2.5,false,NaN,,1\n3,4',
    "big,mixed\n9223372036854775808,1\n1,true",
    "\nfirst line empty",
    "timestamp,timestamp,status,fuel_consumption\n1,2,3,4",
    HEADER,
    HEADER,
    "",
    "",
    None,
]


def build_weather_body(time, temperature, precipitation) -> str:
    daily = {
        "time": time,
        "temperature_2m_mean": temperature,
        "precipitation_sum": precipitation,
    }
    return json.dumps({"elevation": 12, "daily": daily})


VALID_BODY = build_weather_body(
    ["2024-07-09", "2024-07-09", "soon"], [1, None, -2.5], [0.1, 1e-3, None]
)
WEATHER_RESPONSES = [
    (200, build_weather_body([], [], [])),
    (200, build_weather_body(["2024-07-09"], [1, 2], [1])),
    (200, build_weather_body([20240709], [1], [1])),
    (200, build_weather_body(["2024-07-09", None], [1, 1], [1, 1])),
    (200, build_weather_body(["2024-07-09"], ["NaN"], [1])),
    (200, build_weather_body(["2024-07-09"], [True], [1])),
    (200, build_weather_body(["2024-07-09"], None, [1])),
    (200, VALID_BODY.replace("daily", "Daily")),
    (200, VALID_BODY.replace('"', "'")),
    (200, VALID_BODY[:-1]),
    (200, VALID_BODY + "<html>"),
    (200, f"[{VALID_BODY}]"),
    (200, f"{VALID_BODY},{VALID_BODY}"),
    (200, f'{VALID_BODY},"more":1'),
    (200, ""),
    (206, VALID_BODY),
    (None, VALID_BODY),
    (200, None),
    (200, f' {{"elevation": 0, {VALID_BODY[1:]}\n'),
]

_NIGHT = at("2024-07-07 20:00")

EDGE_CASE_ROWS = {
    "mines": MINES,
    "production_logs": LOGS,
    "equipment_sensors": READINGS,
    "weather": WEATHER_ENTRIES,
    "site_weather": [(ODD_SITE, *entry) for entry in WEATHER_ENTRIES],
    "source_mines": [
        (901, "OD1", 'Odd "{One}"', ODD_SITE, "Active"),
        (903, "", "", "", "Active "),
    ],
    "source_logs": [
        (90002, day("2024-03-09"), 901, "day\t", Decimal("50.00"), Decimal("6.0")),
        (90008, day("2024-03-07"), 903, "Day", Decimal("-0.07"), None),
        (90009, day("2024-07-09"), 998, "Day", None, None),
    ],
    # Files with higher IDs arrive first.
    "sensor_files": [
        (9000 + n, "odd.csv", _NIGHT - timedelta(hours=2 * n), text)
        for n, text in enumerate(CSV_TEXTS)
    ],
    "weather_responses": [
        (
            9000 + n,
            HOME,
            day("2024-07-09"),
            day("2024-07-09") + timedelta(n % 5),
            _NIGHT,
            *response,
        )
        for n, response in enumerate(WEATHER_RESPONSES)
    ],
    "source_columns": [
        ("../odd table", 1, "Id", "TINYINT(3) UNSIGNED", "YES", ""),
        ("../odd table", 2, "iD", "bigint unsigned", "YES", "UNI"),
        ("../odd table", 3, "a.b `c`", "datetime(6)", "NO", ""),
        ("../odd table", 4, "part", "enum('int','a) unsigned')", "NO", ""),
        ("../odd table", 6, "flag", "Boolean", "YES", ""),
        ("no rows", 1, "day", "date", "NO", "PRI"),
    ],
    "source_rows": [
        (
            90001,
            "../odd table",
            ["255", "18446744073709551615", "2024-03-10 02:30:00"],
            2,
        ),
        (
            90002,
            "../odd table",
            ["255", "18446744073709551615", "2024-03-10 02:30:00.5"],
            1,
        ),
        (
            90003,
            "../odd table",
            ["32768", "1" * 21, "0000-00-00 00:00:00", "", "", "true", "x"],
            1,
        ),
        (90004, "../odd table", [" 1", "1\n", "2024-03-10", None, None, "1"], 1),
        (90005, "../odd table", [], 1),
        (90006, "../odd table", [None, None], 1),
        (90007, "undescribed", ["1"], 1),
        (90008, "undescribed", ["1"], 1),
    ],
}
