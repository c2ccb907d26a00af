"""Synthetic test datasets, including deliberately corrupted records."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tallyhouse.schema import KINDS, RAW_TABLES

WORKED_EXAMPLE = {
    "providers_map": [(1, "One"), (2, "Two")],
    "games_map": [(1, "Dice", 1)],
    "players": [
        (n, "2023-01-01", "standard", country)
        for n, country in enumerate("DE RU US FR UK".split(), 1)
    ],
    "currency_rates": [
        ("2024-01-01", "USD", "1"),
        ("2024-01-01", "EUR", "0.8"),
        ("2024-01-10", "EUR", "1.2"),
        ("2024-01-01", "RUB", "70"),
        ("2024-02-01", "RUB", "75"),
        ("2024-01-15", "GBP", "0.8"),
        ("2024-02-10", "GBP", "0"),
    ],
    "deposits": [
        (1, 1, "2024-01-09", 1, "100", "EUR"),
        (2, 1, "2024-01-10", 1, "100", "EUR"),
        (3, 1, "2024-01-31", 1, "100", "EUR"),
        (4, 2, "2024-01-31", 1, "7000", "RUB"),
        (5, 5, "2024-01-14", 1, "50", "GBP"),
        (6, 5, "2024-02-10", 1, "50", "GBP"),
    ],
    "withdrawals": [
        (1, 1, "2024-01-05", 1, "0.02", "EUR"),
        (2, 2, "2024-02-29", 1, "1500", "RUB"),
    ],
    "games": [
        (1, 3, "2024-03-01", "10", "USD", 1, 1),
        (2, 3, "2024-03-01", "10", "USD", 1, 1),
        (3, 5, "2024-01-15", "8", "GBP", 1, 1),
    ],
}
# Excludes the two deposits with no usable exchange rate, so every check passes.
CLEAN_EXAMPLE = WORKED_EXAMPLE | {"deposits": WORKED_EXAMPLE["deposits"][:4]}
# The date range is too wide to broadcast the rates as a daily lookup table.
MISTYPED_YEARS = WORKED_EXAMPLE | {
    "currency_rates": [*WORKED_EXAMPLE["currency_rates"], ("0024-01-01", "EUR", "2")],
    "withdrawals": [
        (1, 1, "0024-03-05", 1, "3", "EUR"),
        (2, 2, "9999-12-31", 1, "150", "RUB"),
    ],
    "txn_feed": [
        (1, "2026-01-01 00:00", "withdrawal", 2, 2, "0024-04-05", 1, "9", "EUR", None),
        (2, "2026-01-01 00:00", "deposit", 20, 1, "0024-04-05", 1, "2000", "EUR", None),
    ],
}

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
SKEWED_PLAYER_ID = 7
BYTE_ORDER_MARK = chr(0xFEFF)

_PLAYERS = [LOWEST_ID, -1, 0, *range(1, 40), HIGHEST_ID]
_COUNTRIES = [
    "DE",
    "DE",
    "US",
    "UK",
    "de",
    "",
    " ",
    "D",
    "D ",
    "РУ",
    "～",
    "🎲",
    '",',
    "\n",
    "\r\n",
    "\\N",
    "#",
]
_TYPES = ["standard", "vip", "vip ", "", "premium" + " " * 30]
_CURRENCIES = [
    "USD",
    "USD",
    "EUR",
    "EUR",
    "RUB",
    "GBP",
    "US",
    "US ",
    "eur",
    "",
    "₽",
    "JPY",
    "TNY",
    "BIG",
]
_AMOUNTS = [
    "0",
    "0.01",
    "-0.01",
    "2.01",
    "-2.01",
    "50",
    "50",
    "400",
    "999.99",
    "-300",
    "123456789012.34",
]
_NAMES = [
    "Dice",
    "Dice",
    "",
    ' a, "b"\nc\\ ',
    "é🎲" * 50,
    "x\r\ny",
    '"',
    "ends in a break\n",
]


def generate_edge_case_dataset(seed: int = 1) -> dict:
    """Generate all tables with boundary and look-alike values, nulls, duplicates and skew (one player has a third of the rows)."""
    rng = random.Random(seed)

    def random_date():
        return rng.choice(
            [date(1969, 12, 30)]
            + [date(2024, 1, 1) + timedelta(rng.randrange(430))] * 400
        )

    def generate_transaction(txn_id):
        return (
            txn_id,
            (
                SKEWED_PLAYER_ID
                if rng.random() < 1 / 3
                else rng.choice([*_PLAYERS, 100, 101, 102])
            ),
            random_date(),
            rng.randrange(5),
            rng.choice(
                ["9999999999999999.99"]
                + _AMOUNTS * 4
                + [f"{rng.uniform(0, 300):.2f}"] * 80
            ),
            rng.choice(_CURRENCIES),
        )

    def generate_stored_transactions(count):
        return [
            generate_transaction(txn_id)
            for txn_id in (LOWEST_ID, *range(count), HIGHEST_ID)
        ]

    deposits, withdrawals = generate_stored_transactions(
        1500
    ), generate_stored_transactions(700)
    deposits += [(2000 + row[0], *row[1:]) for row in deposits[1:20]]
    # A chain of accounts, each of which shares two unusual deposits with the next.
    deposits += [
        (
            3000 + 4 * link + 2 * occurrence + side,
            200 + link + side,
            "2024-05-05",
            occurrence,
            f"{link}.77",
            "USD",
        )
        for link in range(30)
        for occurrence in (0, 1)
        for side in (0, 1)
    ]
    bets = [(*row, rng.randrange(16)) for row in generate_stored_transactions(2500)]
    rate_choices = {
        "USD": ["1"],
        "EUR": ["0.8", "2", "0.923457", "1.099999", "0"],
        "RUB": ["70", "84", "84.000001", "-70", "0"],
        "GBP": ["0.75", "200.000001"],
        "US": ["3"],
        "US ": ["4"],
        "TNY": ["0.000001"],
        "BIG": ["999999999999.999999"],
    }
    rates = {
        (random_date(), currency): rng.choice(values)
        for currency, values in rate_choices.items()
        for _ in range(40)
    }
    rates |= {(date(2024, 3, 1), "US"): "3", (date(2024, 3, 1), "US "): "3"}
    rates = {key: rate for key, rate in rates.items() if key[0] < date(2025, 2, 1)}

    redelivered_txns = [("deposit", *row, None) for row in deposits[:40]] + [
        ("bet", *row) for row in bets[:40]
    ]
    incoming_txns = [
        (
            rng.choice([*KINDS] * 9 + ["bonus", "bet "]),
            *generate_transaction(rng.randrange(1400, 2700)),
            rng.randrange(16),
        )
        for _ in range(2500)
    ]
    return {
        "providers_map": list(enumerate(_NAMES[2:6])),
        "games_map": [
            (game_id, rng.choice(_NAMES), rng.randrange(5)) for game_id in range(14)
        ],
        "players": [
            (n, random_date(), rng.choice(_TYPES), _COUNTRIES[n % len(_COUNTRIES)])
            for n in [*_PLAYERS, 99]
        ],
        "currency_rates": [(*key, rate) for key, rate in rates.items()],
        "deposits": deposits,
        "withdrawals": withdrawals,
        "games": [(*row[:3], row[4], row[5], row[3], row[6]) for row in bets],
        "txn_feed": _generate_feed(
            rng, redelivered_txns + incoming_txns + incoming_txns[:50]
        ),
        "player_feed": _generate_feed(
            rng,
            [
                (
                    rng.choice(
                        [
                            SKEWED_PLAYER_ID,
                            rng.randrange(30, 102),
                            rng.randrange(200, 900),
                        ]
                    ),
                    random_date(),
                    rng.choice([*_TYPES, "x" * 21]),
                    rng.choice(["DE", "DE", "DE  ", " DE", "USA", "🎲🎲", "DE\t", ""]),
                )
                for _ in range(2200)
            ],
        ),
        "rate_feed": _generate_feed(
            rng,
            [
                (
                    random_date(),
                    rng.choice(["EUR", "EUR  ", "JPY", "EURO", "US "]),
                    rng.choice(["0", "1.5"]),
                )
                for _ in range(60)
            ]
            + [(*key, "9") for key in list(rates)[::4]],
        ),
        "csv_records": _generate_deliveries(rng),
        "payouts": [
            (
                payout_id,
                rng.choice([LOWEST_ID, 5, rng.randrange(2600)]),
                random_date(),
                rng.choice(_AMOUNTS),
            )
            for payout_id in range(1500)
        ],
        "erasure_requests": [
            (request_id, player_id, datetime(2026, 1, 1))
            for request_id, player_id in enumerate(
                [
                    None,
                    SKEWED_PLAYER_ID,
                    SKEWED_PLAYER_ID,
                    LOWEST_ID,
                    5,
                    8,
                    22,
                    99,
                    100,
                    201,
                    999,
                ]
            )
        ],
    }


def _generate_feed(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Generate a feed with nulls and exact duplicates. Timestamps span a DST change and are unrelated to ``seq_no``."""
    rng.shuffle(rows)
    feed = [
        (
            (index - 10) * 10**15 + 1,
            datetime(2026, 3, 1)
            + timedelta(
                hours=rng.randrange(24 * 40), microseconds=rng.choice([0, 0, 1])
            ),
            *[None if rng.random() < 0.02 else value for value in row],
        )
        for index, row in enumerate(rows)
    ]
    feed += rng.choices(feed, k=len(feed) // 10)
    rng.shuffle(feed)
    return feed


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    """Generate six deliveries: valid, malformed rows, orphaned rows, missing file, only unknown files, valid again."""
    valid_values = {
        "date": ["2024-01-01", " 2024-02-29 ", '"2024-01-20"', "1500-03-01"],
        "decimal(18,2)": [
            "1.005",
            "-1.005",
            "1.0049",
            "+.5",
            "7.",
            " 0012 ",
            "9999999999999999.994",
        ],
        "decimal(18,6)": ["1", "0.0000005", "2.5", "0"],
        "currency": ["USD", "USD   ", "US ", "EUR", '""', '"a\nb"', '5"'],
        "country": ["DE", "US  ", "", "🎲🎲"],
        "registration_type": ["vip", '"standard"'],
        "name": [
            "Plain",
            '"a, ""b""\n\nc"',
            " back\\slash ",
            "é" * 100 + "  ",
            '"x\r\ny"',
            '"ends\n"',
            'a 5" disk',
        ],
    }
    invalid_values = {
        "bigint": [
            "",
            "1.5",
            "1e3",
            "٣",
            "9223372036854775808",
            "1 2",
            "\t1",
            '"1\n"',
            "+",
        ],
        "date": ["", "2023-02-29", "2024", "2024-1-1", "2024-01-01T00", "0000-01-01"],
        "decimal(18,2)": [
            "",
            '"1,50"',
            "NaN",
            "1e2",
            ".",
            "1.2.3",
            "9999999999999999.995",
        ],
        "decimal(18,6)": ["-", "1000000000000"],
        "string": ["y" * 3000, " " * 100 + "z"],
    }

    def generate_csv_value(field, ids, parent_ids):
        if field.type == "bigint":
            id_value = rng.choice(parent_ids if field.parent else ids)
            return rng.choice(["{}", " {} ", "00{}", '"{}"', "+{}"]).format(id_value)
        return rng.choice(
            valid_values.get(field.name)
            or valid_values.get(field.type)
            or valid_values["name"]
        )

    records = []
    for month, defect in enumerate(
        [None, "malformed", "orphans", "missing", "foreign", None], 1
    ):
        records += [
            (date(2025, month, 1), "notes.txt", line) for line in ("hello", "1,2")
        ]
        for table in RAW_TABLES if defect != "foreign" else ():
            if defect == "missing" and table.name == "players":
                continue
            ids = range(month * 15) if table.kind else range(month + 2)
            parent_ids = range(9 if defect == "orphans" else 3)
            rows = [
                [generate_csv_value(field, [key], parent_ids) for field in table.fields]
                for key in [*ids, *rng.choices(ids, k=9)]
            ]
            lines = [",".join(row) for row in rows]
            if defect == "malformed":
                lines += [
                    "",
                    " ",
                    lines[0] + ",",
                    ",".join(rows[0][:-1]),
                    ",".join(table.columns),
                ]
                lines += [
                    ",".join([*rows[-1][:index], value, *rows[-1][index + 1 :]])
                    for index, field in enumerate(table.fields)
                    for value in invalid_values[field.type]
                ]
            rng.shuffle(lines)
            header = rng.choice(
                [BYTE_ORDER_MARK + "ID,NAME", "", '"two\nlines"', lines[0]]
            )
            records += [
                (date(2025, month, 1), table.file_name, line)
                for line in (header, *lines)
            ]
    # Record IDs increase within a file, but later deliveries have lower IDs.
    return [
        (3 * index - 10**6 * record[0].month, *record)
        for index, record in enumerate(records)
    ]
