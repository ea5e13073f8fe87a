"""Synthetic, deliberately corrupt test rows: nulls, duplicates, malformed strings and extreme numbers."""

import math
from datetime import date
from random import Random

from tests.tables import (
    make_airport,
    make_bag,
    make_booking,
    make_csv_lines,
    day,
    make_flight,
    make_remark,
    update,
)

INT_MAX = 2**31 - 1

_LOCATORS = [None, "", "STAFF0", "staff0", *(f"ODD{number}" for number in range(40))]
_REQUESTS = [
    None,
    "",
    " \t",
    "Airport Wheelchair",
    "\N{NO-BREAK SPACE}MANUAL WHEELCHAIR\t",
    "electric  wheelchair",
    "Electric Wheelchair\N{EM SPACE}",
    "unaccompanied minor",
    'Note: "aisle", then\nСПАСИБО\r\n' + "very " * 600 + "long",
]
_UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    "TBD",
    "2024-02-30T08:00:00Z",
    "2024-03-01T24:00:00Z",
    " 2024-03-01T08:00:00Z",
]


def _random_flight_key(rng: Random) -> dict:
    if rng.random() < 0.2:
        return {
            "company_id": "TT",
            "number": 1,
            "day": day(9),
            "origin": "AAA",
            "destination": "TWO",
        }
    if rng.random() < 0.05:
        return dict.fromkeys(["company_id", "number", "day", "origin", "destination"])
    origin, destination = rng.choice(
        [("AAA", "TWO"), ("AAA", "NAM"), (None, "EMP"), ("", None), ("ÄÖ", "two")]
    )
    company, number = rng.choice([("TT", 1), ("TT", 0), ("", None), (None, 1)])
    flight_date = rng.choice([day(-8), day(0), day(9), day(25), None])
    return {
        "company_id": company,
        "number": number,
        "day": flight_date,
        "origin": origin,
        "destination": destination,
    }


def _random_timestamp(rng: Random, flight_date: date | None) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(_UNPARSEABLE_TIMESTAMPS)
    time_of_day = rng.choice(
        [
            "00:00:00",
            "02:30:00",
            "08:00:00",
            "08:00:00",
            "08:15:00",
            "09:30:30",
            "23:59:59",
        ]
    )
    return f"{flight_date or day(0)}{rng.choice('T ')}{time_of_day}{rng.choice(['Z', 'Z', '', '-06:00', '+05:30'])}"


def _random_flight_fields(rng: Random) -> dict:
    key = _random_flight_key(rng)
    return key | {
        "due": _random_timestamp(rng, key["day"]),
        "left": _random_timestamp(rng, key["day"]),
        "actual_arrival_datetime_local": _random_timestamp(rng, day(0)),
        "ground": rng.choice([None, -10, 0, 25, 35, 39, 40, 49, 50, 90, INT_MAX]),
        "actual_ground_time_minutes": rng.choice([None, -5, 0, 30, 70]),
        "minimum_turn_minutes": rng.choice([None, -INT_MAX, 0, 30, 30, 30]),
        "total_seats": rng.choice([None, -1, 0, 10, 50]),
        "carrier": rng.choice([None, "", "MAINLINE", " Express", "express"]),
        "fleet_type": rng.choice(
            [None, "", "B787-9", "b777", " A350", "A380", 'A320 "neo", 2']
        ),
        "forecast": rng.choice([None, math.nan, -0.0, 25.0, 25.5]),
    }


def _random_booking(rng: Random) -> dict:
    key = _random_flight_key(rng)
    return make_booking(
        **key,
        locator=rng.choice(_LOCATORS),
        created=rng.choice([None, date(1900, 1, 1), key["day"], day(7), day(40)]),
        total_pax=(
            rng.choice([None, -1, 0, 1, 1, 2, 3, 5]) if rng.random() < 0.99 else INT_MAX
        ),
        lap_child_count=rng.choice([None, 0, 1]),
        is_child=rng.choice([None, "", "N", "y", "Y", "Yes", " Y"]),
        is_stroller_user=rng.choice([None, "N", "N", "Y"]),
        basic_economy_ind=rng.choice([None, 0, 1, 2]),
    )


def _make_extract_lines() -> list[dict]:
    numbers = [
        "7",
        "007",
        "-0",
        "+7",
        " 7",
        "7.0",
        "1e3",
        str(2**31),
        str(2**63),
        "NaN",
        "-0.0",
        "0.",
        "٧",
    ]
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-3-1",
        "2024-03-01 ",
        "0000-01-01",
        "2024-03-01T00:00:00",
    ]
    return [
        *make_csv_lines(
            "flight_level/odd.csv",
            "total_seats,flight_number,predicted_departure_delay_minutes,total_seats",
            *(f"{number},{number},{number},1" for number in numbers),
            f"1,1,{'9' * 400},1",
            first_line=-3,
        ),
        *make_csv_lines(
            "flight_level/dates.csv", '"scheduled_departure_date_local"', *dates, '""'
        ),
        *make_csv_lines(
            "airports/nested/odd.csv",
            'note,"iso_country_code",airport_iata_code',
            ",NA,WDH",
            '"a, ""b""","",""""',
            '"' + 'x"",' * 20_000 + '",US, A ',
            "",
            " ",
            'a,b"c,d',
            'a,"b"c,d',
            'a,b,"c',
            "a,b,c,",
            "a,b,c\N{LINE SEPARATOR}",
        ),
        *make_csv_lines("bag_level/no_header.csv", "", "a", ""),
        *make_csv_lines(
            "bag_level/broken_header.csv", 'bag_type,"company_id', 'Origin,"TT'
        ),
        *make_csv_lines("pnr_remarks/only_header.csv", "record_locator"),
        *make_csv_lines("airports_old/ignored.csv", "a", 'b"'),
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table. Low cardinality makes duplicate keys and exact ties common."""
    rng = Random(seed)
    flights = [make_flight(**_random_flight_fields(rng)) for _ in range(150)]
    updates = [
        update(9000 + number, rng.randrange(4), **_random_flight_fields(rng))
        for number in range(80)
    ]
    tags = [None, "", "0000000000", "0", *(f"{number:010}" for number in range(1, 30))]
    bag_types = [
        None,
        "",
        "Origin",
        "Origin",
        "Transfer",
        "Transfer",
        "Hot Transfer",
        "Hot Transfer",
        "transfer",
    ]
    return {
        "flight_level": flights + flights[:10] + flights[:1] * 30,
        "pnr_flight_level": [_random_booking(rng) for _ in range(900)] * 2,
        "pnr_remarks": [
            make_remark(
                locator=locator,
                number=rng.choice([None, 0, 1, 1, 2]),
                request=rng.choice(_REQUESTS),
            )
            for locator in _LOCATORS[:6] * 4
        ],
        "bag_level": [
            make_bag(
                **_random_flight_key(rng),
                tag=rng.choice(tags),
                bag_type=rng.choice(bag_types),
            )
            for _ in range(500)
        ],
        "airports": [
            make_airport("TWO", "US"),
            make_airport("TWO", "MX"),
            make_airport("NAM", "NA"),
            make_airport("EMP", ""),
        ],
        "flight_updates": updates + updates[:10],
        "extract_lines": _make_extract_lines(),
    }
