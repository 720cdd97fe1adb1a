"""Small datasets with a high density of time-series edge cases.

All data is synthetic, including the malformed payloads and dates.
"""

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -3.5, 0.00004, 2e9]
EDGE_CASE_SYMBOLS = [
    None,
    "",
    "euro",
    "EURO ",
    "two\r\nlines",
    "PEÑA",
    "PEÑA",
    "\U0001f4b6",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2023-02-30",
    "2023-2-3",
    " 2023-02-03",
    "2023-02-03\n",
    "0000-01-01",
]

# Month, week and filter boundaries, plus times in New York's DST gap and overlap.
BOUNDARY_TIMESTAMPS = [
    at("2022-11-06 01:30:00"),
    at("2022-12-01 00:00:00"),
    at("2023-01-01 00:00:00"),
    at("2023-01-02 00:00:00"),
    at("2023-02-01 00:00:00"),
    at("2023-02-13 15:00:00"),
    at("2023-03-12 02:30:00"),
]
OFFSETS_MICROS = [
    0,
    0,
    0,
    -1,
    1,
    250_750,
    2_000_000,
    10_000_000,
    3_600_000_000,
    -3_600_000_000,
]

PERIOD_LITERALS = [
    *(
        "0001",
        "2022",
        "2023",
        "9998",
        "2023-01",
        "2023-02",
        "2023-01-01",
        "2023-02-13T15",
    ),
    *("2023-03-12T02", "2023-03-12T02:30", "2023-02-01T00:00:00", "2024-02-29"),
    *(
        "",
        "0000",
        "9999",
        "2023-13",
        "2023-02-30",
        "2023-02-13T24",
        "2023-02-13 15",
        "2023\n",
    ),
]


def write_edge_case_datasets(
    output_dir: Path, like: Path, empty: bool = False, seed: int = 7
) -> None:
    """Write each dataset as Parquet, using the schema of the matching file in ``like``."""
    for name, rows in _generate_datasets(Random(seed)).items():
        schema = pq.read_schema(like / f"{name}.parquet")
        records = (
            [] if empty else [dict(zip(schema.names, row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def _generate_datasets(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def fuzz(value: object, edge_cases: list) -> object:
        return choice(edge_cases) if rng.random() < 0.1 else value

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        all_rows = [
            *rows,
            *rng.choices(rows, k=len(rows) // 5),
            *[rows[1]] * (len(rows) // 3),
        ]
        return rng.sample(all_rows, len(all_rows))

    def random_timestamp() -> datetime | None:
        typical_ts = at("2023-01-05") + timedelta(
            days=choice(range(14)), hours=choice(range(24))
        )
        ts = choice([typical_ts, choice(BOUNDARY_TIMESTAMPS)]) + timedelta(
            microseconds=choice(OFFSETS_MICROS)
        )
        return fuzz(ts, [None, ts, ts])

    def random_symbol() -> str | None:
        return fuzz(
            choice(["EURO", "EURO", "USD", "OTHER", "KIVORA"]), EDGE_CASE_SYMBOLS
        )

    def random_price() -> float | None:
        price = choice([49.99, 50.00005, rng.randint(45_000, 55_000) / 1_000])
        return fuzz(price, [0.1, *EDGE_CASE_NUMBERS])

    def random_amount() -> float | None:
        return fuzz(choice([15.0, rng.randint(100, 3_000) / 100]), EDGE_CASE_NUMBERS)

    def random_venue() -> int | None:
        return fuzz(choice([1, 2, 3]), [None, 99])

    def random_account() -> int | None:
        return fuzz(choice([1, 1, 2, 3, 4]), [None, 77])

    def make_trade(seq: int, ts: datetime | None) -> tuple:
        side = fuzz(choice(["buy", "sell"]), [None, "cross", "BUY"])
        settle_date = choice(
            ["2023-03-12", "2024-02-29", "0001-01-01", "9999-12-31", *EDGE_CASE_DATES]
        )
        memo = choice([None, "", 'a "quoted"\nmemo'])
        return (
            seq,
            random_symbol(),
            random_price(),
            random_amount(),
            ts,
            side,
            random_account(),
            random_venue(),
            settle_date,
            memo,
        )

    base_seq = 2**40
    trades = [make_trade(base_seq + 3 * i, random_timestamp()) for i in range(700)]
    trades += [make_trade(base_seq - 2, at("1969-12-31 23:59:59.999500"))]
    trades += [(base_seq + 3_000 + i, *choice(trades[:6])[1:]) for i in range(120)]

    feed_timestamps = [
        at("2022-10-05"),
        at("2023-03-12 03:30"),
        at("2023-04-01"),
        at("2023-04-02 09:00"),
    ]
    feed = [
        (
            *make_trade(
                base_seq + 5_000 + i,
                choice([random_timestamp(), choice(feed_timestamps)]),
            ),
            [1, 4, 6][i // 50],
        )
        for i in range(150)
    ]
    feed += [(*row, 1) for row in trades[:5]] + [(*row, 5) for row in trades[5:10]]
    feed += [(*make_trade(trades[20][0], at("2023-04-03")), 6)]

    target_seqs = [row[0] for row in (*trades[:30], *feed[:5])]
    corrections = [
        (
            i,
            fuzz(choice(target_seqs), [None, 5]),
            choice([None, random_price()]),
            choice([None, random_amount()]),
        )
        for i in range(90)
    ]

    def make_quote(seq: int) -> tuple:
        bid = choice([49.0, 49.5, 50.0])
        ask = bid + choice([0.0, 0.25, 0.5, 0.5, -0.25])
        return (
            seq,
            random_symbol(),
            random_venue(),
            fuzz(bid, EDGE_CASE_NUMBERS),
            fuzz(ask, EDGE_CASE_NUMBERS),
            random_timestamp(),
        )

    def make_reading(seq: int) -> tuple:
        sensor = fuzz(
            choice(["hub", "hub", "hub", "north", "south"]), [None, "", "Hub"]
        )
        offset = timedelta(
            minutes=30 * choice(range(80)), microseconds=fuzz(0, [1, -1])
        )
        measured_at = at("2023-02-12 06:00") + offset
        received_at = measured_at + timedelta(seconds=choice([-5, 1, 10, 11, 40_000]))
        temperature = fuzz(
            choice([20.0, 20.0, 20.0, 20.5]), [-0.0, 45.0, 300.0, *EDGE_CASE_NUMBERS]
        )
        humidity = fuzz(50.0, [None, math.nan])
        timestamps = (fuzz(ts, [None]) for ts in (measured_at, received_at))
        return (seq, sensor, temperature, humidity, *timestamps)

    def make_message(msg_id: int) -> tuple:
        ticker = choice(["E", "E", "007", "7", " E", ""])
        raw_price = fuzz("501250", ["-1", "1.5", "1" * 18, "1" * 19, "n/a"])
        raw_time = choice(
            ["1678588200", "1678588200", "1680000000", "0", "253402300800", "9" * 18]
        )
        as_csv = f"{ticker},{raw_price},1800,{raw_time}"
        as_json = f'{{"ticker":"{ticker}","price":{raw_price},"amount":"1800","time":{raw_time},"x":[1]}}'
        venue_id = fuzz(choice([1, 2]), [3, 4, 99])
        malformed = [
            None,
            "",
            "HEARTBEAT",
            f"{as_csv},extra",
            as_json[:-1],
            f"{as_json} x",
            "[]",
        ]
        payload = fuzz(
            as_json if venue_id == 2 else as_csv, [as_csv, as_json, *malformed]
        )
        return (msg_id, venue_id, at("2023-03-28"), payload)

    def make_offer(offer_id: int) -> tuple:
        markup, competitor_markup = (float(rng.randint(5, 40)) for _ in range(2))
        accepted = fuzz(markup + rng.gauss(0, 4) < competitor_markup, [None])
        markups = (
            fuzz(bps, [0.5, 100.0, 100.5, *EDGE_CASE_NUMBERS])
            for bps in (markup, competitor_markup)
        )
        return (
            offer_id,
            random_account(),
            random_symbol(),
            random_amount(),
            random_price(),
            *markups,
            random_timestamp(),
            accepted,
        )

    def make_rule(rule_id: int) -> tuple:
        scope = (choice([None, 1, 2]), choice([None, "retail", "pro"]))
        return (
            rule_id,
            *scope,
            choice(BOUNDARY_TIMESTAMPS[1:]),
            float(rng.randint(0, 30)),
        )

    def make_scan(scan_id: int) -> tuple:
        period, low, high = (
            fuzz(choice(PERIOD_LITERALS[:12]), [None]) for _ in range(3)
        )
        if scan_id < len(PERIOD_LITERALS):
            period = high = PERIOD_LITERALS[scan_id]
        thresholds = (
            choice([None, None, value, value, math.nan]) for value in (49.99, 15.0)
        )
        return (
            scan_id,
            choice([None, random_symbol()]),
            *thresholds,
            period,
            low,
            high,
        )

    return {
        "trades": rng.sample(trades, len(trades)),
        "trade_feed": add_duplicates(feed),
        "trade_corrections": add_duplicates(corrections),
        "quotes": add_duplicates([make_quote(base_seq + seq) for seq in range(600)]),
        "sensor_readings": add_duplicates([make_reading(seq) for seq in range(500)]),
        "venue_messages": add_duplicates(
            [make_message(msg_id) for msg_id in range(400)]
        ),
        "price_offers": [make_offer(offer_id) for offer_id in range(600)],
        "accounts": [(1, "retail"), (2, "pro"), (3, None), (4, "Retail")],
        "venues": [
            (1, "First", "csv", 10_000, 100, 1_000_000, 9_000_000_000),
            (2, "Second", "json", 100_000, 1_000, 1_000, 86_399_999_999),
            (3, "Unreadable", "xml", 1, 1, 1, 0),
            (4, "Indivisible", "csv", 0, 1, 1, 0),
        ],
        "venue_tickers": [
            (1, "E", "EURO"),
            (1, "007", "USD"),
            (2, "E", "OTHER"),
            (2, "7", "EURO"),
        ],
        "pricing_rules": [make_rule(rule_id) for rule_id in range(24)],
        "saved_scans": [make_scan(scan_id) for scan_id in range(120)],
        "offer_venues": [(offer_id, random_venue()) for offer_id in range(20, 600)],
    }
