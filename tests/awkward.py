"""Generators for a small archive of edge cases and malformed data.

All data is synthetic, including the deliberately corrupted files and payloads. It covers skewed
keys, duplicate rows, IDs that do not follow arrival order, and timestamps on boundaries, around
midnight and within New York's daylight saving time gap.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta

TICKERS = ["HOT", "HOT", "HOT", "007", "A/B=C", "hot", " HOT", "", "Ø", None]

# The last two names are in code point order; sorting by UTF-16 code unit would reverse them.
COMPANIES = [
    "HOT",
    "007",
    "7",
    "A/B=C",
    "hot",
    "",
    " ",
    "Ø",
    "FLAT",
    "TWIN1",
    "TWIN2",
    "～",
    "\U0001f600",
]

EDGE_CASE_NUMBERS = [None, 0.0, -3.5, math.nan, math.inf]
EDGE_CASE_PRICES = [
    None,
    "",
    "null",
    "NaN",
    "Infinity",
    "-Infinity",
    "inf",
    "0",
    "-4",
    " 9.5\t",
    "1e1",
    "1,5",
    "9d",
    ".5",
    "+7.",
]
EDGE_CASE_VOLUMES = [
    None,
    "",
    "1.2e3",
    "-12.9",
    "-0.5",
    " 77 ",
    "9007199254740993.0",
    "9223372036854775808",
    ".5",
    "1,000",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2023-02-30",
    "2023-12-1",
    "2023-12-15 ",
    "2023-12-15\n",
    "15/12/2023",
    "0000-01-01",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "24:00:00",
    "9:15:00",
    "09:15:60",
    "09:15:00.5",
    "09:15:00\n",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    5,
    "2023-12-10T23:59:59",
    "2023-12-10T23:59:59.000Z",
    "2023-02-30T01:00:00.0",
    "2023-12-10",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \n",
    "[]",
    "[null]",
    "null",
    "12",
    '"text"',
    "<html>",
    "[1, 2]",
    "[[]]",
    "{}",
    "[{}]",
]

_SESSION_STARTS = [
    datetime(2023, 3, 12, 1, 50),
    datetime(2023, 12, 11, 9, 5),
    datetime(2023, 12, 13, 23, 45),
    datetime(2023, 12, 15, 13, 0),
]
_DELAYS = [
    0.25,
    1.5,
    2.0,
    3.0,
    30.0,
    400.0,
    600.0,
    600.000001,
    -600.0,
    -600.000001,
    90_000.0,
]
_NOON = datetime(2023, 12, 13, 12)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows, keyed by table name."""
    rng = random.Random(seed)
    return {
        "stock_ticks": _generate_ticks(rng),
        "minute_bars": _bars(rng),
        "stock_quotes": _quotes(rng),
        "quote_files": _generate_quote_files(rng),
        "api_responses": _generate_responses(rng),
        "topic_messages": _generate_messages(rng),
        "companies": [
            (name, None, rng.choice(["Bank", "Mine", "all", "unknown", None]))
            for name in COMPANIES[:-2]
        ],
        "watchlists": _generate_watchlists(rng),
        "resumed_responses": _generate_responses(rng),
    }


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.08
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_ids(rng: random.Random, count: int) -> list[int]:
    return rng.sample(range(-(2**40), 2**40), count)


def _generate_ticks(rng: random.Random) -> list[tuple]:
    rows = []
    for tick_id in _generate_ids(rng, 1200):
        tick_time = rng.choice(_SESSION_STARTS) + timedelta(
            seconds=30 * rng.randrange(60) + rng.choice([0, 0, 1, 29])
        )
        rows.append(
            (
                tick_id,
                rng.choice(TICKERS),
                tick_time.date(),
                _maybe_edge_case(rng, f"{tick_time:%H:%M:%S}", EDGE_CASE_TIMES),
                rng.choice(["Buy", "Sell", "buy", "", None]),
                rng.choice(["MINNOW", "ORCA", "unknown", "", None]),
                _maybe_edge_case(
                    rng,
                    rng.choice([1, 100, 5000, 12_500, 25_000]),
                    [None, 0, -5, 50_000, 2**53 + 1],
                ),
                _maybe_edge_case(
                    rng, round(rng.uniform(90, 110), 1), EDGE_CASE_NUMBERS
                ),
                _maybe_edge_case(rng, rng.randint(1, 4), [None, 0]),
                _maybe_edge_case(rng, 0.05, EDGE_CASE_NUMBERS),
                tick_time + timedelta(seconds=rng.choice(_DELAYS)),
            )
        )
    valid_row = (
        1,
        "HOT",
        date(2023, 12, 11),
        "09:15:00",
        "Buy",
        "ORCA",
        10,
        150.0,
        1,
        0.0,
        datetime(2023, 12, 11, 9, 15),
    )
    rows += rng.choices(rows, k=100) + [valid_row] * 600
    rng.shuffle(rows)
    return rows


def _bars(rng: random.Random) -> list[tuple]:
    rows = []
    for bar_id in _generate_ids(rng, 900):
        bar_time = rng.choice(_SESSION_STARTS) + timedelta(
            minutes=rng.randrange(30), seconds=_maybe_edge_case(rng, 0, [0.5, 30], 0.2)
        )
        low = round(rng.uniform(90, 102), 1)
        prices = [
            _maybe_edge_case(rng, price, EDGE_CASE_NUMBERS)
            for price in (low + 1, low + rng.choice([8, 8, -1]), low, low + 2)
        ]
        volume = _maybe_edge_case(
            rng, rng.choice([100, 200]), [None, 0, -7, 750, 5000, 2**53 + 1], 0.2
        )
        received_at = bar_time + timedelta(seconds=rng.choice([*_DELAYS, 200_000.0]))
        rows.append(
            (
                bar_id,
                rng.choice(TICKERS),
                bar_time.date(),
                _maybe_edge_case(rng, bar_time, [None]),
                *prices,
                volume,
                received_at,
            )
        )
    return rows


def _quotes(rng: random.Random) -> list[tuple]:
    days = [
        date(2023, 12, 17) - timedelta(days=days_back)
        for days_back in range(95, -1, -1)
        if days_back % 9
    ]
    close_prices, rows = dict.fromkeys(COMPANIES, 100.0), []
    for day in days:
        shared_returns = [rng.gauss(0, 0.02) for _ in range(3)]
        for i, company in enumerate(COMPANIES):
            open_price, in_correlated_pair = close_prices[company], company.startswith(
                "TWIN"
            )
            if in_correlated_pair:
                close_prices[company] = round(open_price * (1 + shared_returns[0]), 2)
            elif company != "FLAT":
                close_prices[company] = round(
                    open_price * (1 + shared_returns[i % 3] + rng.gauss(0, 0.013)), 0
                )
            close_price = close_prices[company]
            adjustment_factor = (
                1.0 if day.month == 12 or company == "FLAT" else [0.5, 0.98, 2.0][i % 3]
            )
            prices = [
                open_price,
                max(open_price, close_price),
                min(open_price, close_price) + _maybe_edge_case(rng, 0, [9], 0.02),
                close_price,
                close_price * adjustment_factor,
            ]
            if rng.random() > 0.04:
                raw_prices = [
                    _maybe_edge_case(
                        rng,
                        str(price),
                        EDGE_CASE_PRICES,
                        0 if in_correlated_pair else 0.02,
                    )
                    for price in prices
                ]
                volume = _maybe_edge_case(
                    rng, f"{rng.randint(1, 9)}000.0", EDGE_CASE_VOLUMES
                )
                rows.append(
                    (
                        _maybe_edge_case(rng, company, [None], 0.01),
                        _maybe_edge_case(rng, str(day), EDGE_CASE_DATES, 0.02),
                        *raw_prices,
                        volume,
                    )
                )
    restated_rows = [
        (
            "HOT",
            "2023-12-08",
            "100",
            "101",
            "99",
            close_price,
            "100",
            rng.choice(["5", "5.5", "5", None]),
        )
        for close_price in rng.choices(
            ["100", "100.0", "1e2", "101", "NaN", None], k=500
        )
    ]
    corrected_rows = [(*row[:-1], "123.0") for row in rng.choices(rows, k=80)]
    rows += rng.choices(rows, k=80) + corrected_rows + restated_rows
    return [
        (quote_id, *row, _NOON + timedelta(hours=rng.randrange(99)))
        for quote_id, row in zip(_generate_ids(rng, len(rows)), rows)
    ]


def _generate_payload(
    rng: random.Random, records: list, **json_kwargs: object
) -> str | None:
    """Serialize records as a JSON array, randomly substituting a malformed or edge-case payload."""
    payload = json.dumps(records, **json_kwargs)
    single_record = json.dumps(records[0])
    mixed_array = json.dumps([*records, 5, single_record, records])
    return _maybe_edge_case(
        rng,
        payload,
        [
            *EDGE_CASE_PAYLOADS,
            single_record,
            single_record,
            mixed_array,
            mixed_array,
            payload[:-9],
            payload + "]",
            payload + " x",
            f"{single_record},{single_record}",
        ],
        0.4,
    )


def _perturb_record_keys(rng: random.Random, record: dict) -> dict | None:
    retained_fields = {
        _maybe_edge_case(rng, key, [key.swapcase()], 0.03): value
        for key, value in record.items()
        if rng.random() > 0.03
    }
    extra_fields = [
        {"Audit": {"Date": "2023-12-10T06:00:00.000", "Close": 1}},
        {"Note": 'é "Date": 1 }, ]'},
        {"Lots": [1, 2.5]},
    ]
    return _maybe_edge_case(
        rng,
        {**_maybe_edge_case(rng, {}, extra_fields, 0.2), **retained_fields},
        [None],
        0.04,
    )


def _generate_quote_files(rng: random.Random) -> list[tuple]:
    def generate_record() -> dict | None:
        price_fields = ("Open", "High", "Low", "Close", "Adj Close")
        fields = {
            "Date": _maybe_edge_case(
                rng, f"2023-12-{rng.choice([14, 15, 15, 18, 19])}", EDGE_CASE_DATES
            ),
            **{
                name: _maybe_edge_case(
                    rng,
                    str(rng.randint(90, 110)),
                    [*EDGE_CASE_PRICES, 68.35, 70, True],
                    0.15,
                )
                for name in price_fields
            },
            "Volume": _maybe_edge_case(
                rng, "1200.0", [*EDGE_CASE_VOLUMES, 59700, 29696400.0], 0.4
            ),
            "company": rng.choice([*COMPANIES, None, "NEW", "..", "x" * 300, 12]),
            **_maybe_edge_case(
                rng,
                {},
                [
                    {"Size": 3},
                    {"Ratio": 3},
                    {"Ratio": 1.0},
                    {"Halted": False},
                    {"Void": None},
                    {"": 1},
                ],
                0.3,
            ),
        }
        return _perturb_record_keys(rng, fields)

    payloads = [
        _generate_payload(
            rng,
            [generate_record() for _ in range(rng.randint(1, 15))],
            indent=2,
            ensure_ascii=False,
        )
        for _ in range(45)
    ]
    payloads += rng.choices(payloads, k=12) + [
        payload.replace("\n", "\r\n") for payload in payloads[:3] if payload
    ]
    return [
        (file_id, f"{file_id}.json", _NOON, payload)
        for file_id, payload in zip(_generate_ids(rng, len(payloads)), payloads)
    ]


def _generate_coin_records(
    rng: random.Random, date_suffixes: list[str]
) -> list[dict | None]:
    records = []
    for _ in range(rng.randint(1, 12)):
        coin_index = rng.randrange(12)
        day = date(2023, 11, 26) + timedelta(days=rng.randrange(9))
        numeric_fields = ("Open", "High", "Low", "Close", "Volume", "Market Cap")
        edge_cases = [None, 0, -1.5, "12.5", "NaN", True, {"Close": 1}, [1]]
        fields = {
            "Name": _maybe_edge_case(
                rng,
                f"C{coin_index + (coin_index % 4 and rng.randrange(2))}",
                [None, "", 7],
                0.05,
            ),
            "Symbol": _maybe_edge_case(
                rng,
                f"C{coin_index}" if coin_index else "Ç\U0001f600",
                [None, "", 7],
                0.05,
            ),
            "Date": _maybe_edge_case(
                rng,
                f"{day}{rng.choice(date_suffixes)}",
                [*EDGE_CASE_DATES, *EDGE_CASE_TIMESTAMPS],
            ),
            **{
                name: _maybe_edge_case(
                    rng, rng.choice([1, 2.5, 2.5, 4.125, 1e-7, 3e21]), edge_cases
                )
                for name in numeric_fields
            },
            "time": _maybe_edge_case(
                rng, f"{rng.randrange(24):02}:14:59", [*EDGE_CASE_TIMES, 915], 0.3
            ),
        }
        records.append(_perturb_record_keys(rng, fields))
    return records


def _generate_responses(rng: random.Random) -> list[tuple]:
    return [
        (
            response_id,
            _maybe_edge_case(
                rng,
                "Hot Coin",
                ["hot coin", "", "Ç", *(f"C{n}" for n in range(20))],
                0.6,
            ),
            rng.choice([None, None, None, 0, 1, 1, 9, 10]),
            _NOON,
            _maybe_edge_case(rng, 200, [None, 404, 503], 0.2),
            _generate_payload(
                rng,
                _generate_coin_records(
                    rng, ["T23:59:59.5", "T00:00:00.000", "T02:30:00.123456"]
                ),
            ),
        )
        for response_id in _generate_ids(rng, 300)
    ]


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for message_id, offset in zip(_generate_ids(rng, 300), rng.sample(range(330), 300)):
        payload = _generate_payload(rng, _generate_coin_records(rng, [""]))
        value = _maybe_edge_case(
            rng,
            None if payload is None else payload.encode(),
            [b"\xff[]", b'[{"Symbol": "\xed\xa0\x80"}]'],
            0.04,
        )
        topic = rng.choice(["coin", "coin", "coin", "realtime", "realtime", "Coin"])
        published_at = _NOON + timedelta(
            microseconds=rng.choice([-(10**10), -1, 0, 1, 10**10])
        )
        key = rng.choice([b"Hot Coin", b"\xff", None])
        rows.append(
            (
                message_id,
                topic,
                _maybe_edge_case(rng, 0, [1]),
                2**33 + offset,
                published_at,
                key,
                value,
            )
        )
    return rows


def _generate_watchlists(rng: random.Random) -> list[tuple]:
    stocks = [
        (rng.choice([1, 1, 1, 2, 3]), "stock", rng.choice([*COMPANIES, None, "NONE"]))
        for _ in range(45)
    ]
    coins = [
        (rng.randrange(1, 6), "coin", name)
        for name in ["Hot Coin", "Hot Coin", "", "Ç", "NONE", None, "HOT"]
    ]
    return [
        *stocks,
        (1, "stock", "HOT"),
        *coins,
        *((4, "coin", f"C{n}") for n in range(15)),
        (5, "Coin", "C19"),
    ]
