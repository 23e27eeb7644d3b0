"""Small marketplace test datasets. All IDs, locations and corrupted values are synthetic."""

import random
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ordermart.feeds import (
    CUSTOMERS,
    FEEDS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    TRANSLATIONS,
    Feed,
)
from ordermart.functions.kinds import DECIMAL, INTEGER, TIMESTAMP

# CSV records in arrival order. Small enough to compute every expected result by hand.
SAMPLE_SHOP = {
    ORDERS: [
        "o1,c1,delivered,2017-01-01 10:00:00,2017-01-01 10:00:18,2017-01-02 08:00:00,"
        "2017-01-09 15:00:00,2017-01-10 00:00:00",
        "o2,c1,delivered,2017-01-15 23:30:00,2017-01-16 01:00:00,2017-01-17 09:00:00,"
        "2017-01-28 12:00:00,2017-01-25 00:00:00",
        "o3,c2,delivered,2017-02-01 09:00:00,,2017-02-02 09:00:00,"
        "2017-02-05 09:00:00,2017-02-20 00:00:00",
        "o4,c3,canceled,2017-02-03 12:00:00,,,,2017-02-10 00:00:00",
        "o5,c9,shipped,2017-01-20 12:00:00,,,,2017-01-30 00:00:00",
        "o6,c2,created,,,,,2017-03-01 00:00:00",
    ],
    ITEMS: [
        "o1,1,p1,s1,2017-01-03 00:00:00,100.00,10.00",
        "o1,2,p2,s2,2017-01-03 00:00:00,50.00,5.00",
        "o2,1,p1,s1,2017-01-18 00:00:00,30.00,",
        "o2,01,p2,s2,2017-01-18 00:00:00,999.00,9.00",
        "o3,1,p3,s2,2017-02-03 00:00:00,20.00,2.00",
        "o3,2,p9,s1,2017-02-03 00:00:00,70.00,7.00",
        "o5,1,p1,s1,2017-01-22 00:00:00,40.00,4.00",
    ],
    CUSTOMERS: [
        "c1,u1,01001,são paulo,SP",
        "c2,u2,70000,brasilia,DF",
        "c3,u1,69900,rio branco,AC",
        "c1,u0,99999,later copy,RJ",
        ",u4,00000,no key,SP",
    ],
    SELLERS: ["s1,01002,campinas,SP", "s2,70001,brasilia,DF", "s3,80000,curitiba,PR"],
    PRODUCTS: [
        "p1,livros,10,100,1,500,20,10,5",
        "p2,jogos,12,200,2,250.505,1.25,1.25,1.25",
        "p3,outros,8,50,1,100,10,,10",
    ],
    PAYMENTS: [
        "o1,1,credit_card,3,120.00",
        "o1,2,voucher,1,45.00",
        "o2,1,boleto,1,30.00",
        "o3,1,credit_card,1,99.00",
        "o5,1,boleto,1,44.00",
        "o6,1,voucher,1,10.00",
    ],
    TRANSLATIONS: ["livros,books", "jogos,games"],
}

LOAD_TIMES = [
    datetime(2022, 6, 1),
    datetime(2022, 6, 1, 8),
    datetime(2023, 5, 31),
    datetime(2023, 7, 1),
]

# Boundary and invalid values for each data type.
EDGE_CASE_VALUES = {
    INTEGER: [
        "01",
        "+2",
        " 3\t",
        "-1",
        "0",
        "1.0",
        "2147483647",
        "2147483648",
        " ",
        "٣",
    ],
    DECIMAL: [
        "0",
        "-5.555",
        ".5",
        "7.",
        "1.5e2",
        "99999999.99",
        "99999999.995",
        "1,5",
        "NaN",
    ],
    TIMESTAMP: [
        "2022-03-13 02:30:00",
        "2022-11-06T01:30",
        " 2023-01-01 ",
        "2022-02-30",
        "2022",
    ],
}
EDGE_CASE_TEXTS = ["sp", " ", "x" * 101, "🚚" * 2, 'a "b", \\c\n']


def write_csv_files(folder: Path, records_by_feed: Mapping[Feed, list[str]]) -> str:
    """Write one CSV file per feed, including a header."""
    folder.mkdir(parents=True, exist_ok=True)
    for feed, records in records_by_feed.items():
        lines = [",".join(feed.columns), *records, ""]
        (folder / f"{feed.name}.csv").write_text("\n".join(lines), encoding="utf-8")
    return str(folder)


def write_raw_file(path: Path, feed: Feed, rows: list[tuple]) -> None:
    """Write rows of string values and a load timestamp to a Parquet file."""
    string_fields = [(column, pa.string()) for column in feed.columns]
    schema = pa.schema([*string_fields, ("loaded_at", pa.timestamp("us"))])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_raw_tables(folder: Path, rows_by_feed: Mapping[Feed, list[tuple]]) -> str:
    """Write all seven raw tables; feeds missing from `rows_by_feed` get an empty table."""
    for feed in FEEDS:
        write_raw_file(
            folder / f"{feed.raw_table}.parquet", feed, rows_by_feed.get(feed, [])
        )
    return str(folder)


def generate_dirty_shop(seed: int = 7) -> dict[Feed, list[tuple]]:
    """Generate raw rows with frequent missing, edge-case and invalid values, ties and duplicates."""
    rng = random.Random(seed)
    translated_categories = ["livros", "jogos", "brinquedos", "Livros", "sem_nome"]
    categories = [*translated_categories, "outros", "JOGOS ", "livro"]
    cities = [
        "Porto Alegre",
        "RIBEIRÃO-pires",
        "ribeira\u0303o",
        "portoalegre",
        "d'porto\u00a0x",
    ]
    states = ["SP", "SP", "RJ", "DF", "AM", "AC"]

    def random_value(prefix: str, count: int) -> str:
        return f"{prefix}{rng.randrange(count)}"

    def random_amount() -> str:
        return rng.choice(["10.00", "20.00", f"{rng.uniform(1, 90):.3f}"])

    def random_order_timestamps() -> list[str]:
        purchased_at = datetime(2022, 1, 1) + timedelta(
            seconds=rng.randrange(730 * 86_400)
        )
        event_times = (
            purchased_at + timedelta(days=rng.uniform(-0.2, 1) * days)
            for days in (1, 5, 30, 25)
        )
        return [str(timestamp) for timestamp in (purchased_at, *event_times)]

    def random_location() -> tuple[str, ...]:
        return random_value("0", 99), rng.choice(cities), rng.choice(states)

    clean_rows = {
        ORDERS: [
            (
                f"o{n}",
                random_value("c", 64),
                rng.choice(["delivered", "canceled"]),
                *random_order_timestamps(),
            )
            for n in range(150)
        ],
        ITEMS: [
            (
                random_value("o", 160),
                random_value("", 5),
                random_value("p", 32),
                random_value("s", 9),
                random_order_timestamps()[2],
            )
            + (random_amount(), random_amount())
            for _ in range(450)
        ],
        PAYMENTS: [
            (
                random_value("o", 160),
                random_value("", 3),
                rng.choice(["boleto", "voucher"]),
                random_value("", 9),
                random_amount(),
            )
            for _ in range(220)
        ],
        CUSTOMERS: [
            (f"c{n}", random_value("u", 40), *random_location()) for n in range(60)
        ],
        SELLERS: [(f"s{n}", *random_location()) for n in range(8)],
        PRODUCTS: [
            (
                f"p{n}",
                rng.choice(categories),
                random_value("", 60),
                random_value("", 900),
                random_value("", 5),
            )
            + (random_amount(), random_amount(), random_amount(), random_amount())
            for n in range(30)
        ],
        TRANSLATIONS: list(
            zip(translated_categories, ["books", "games", "games", "", None])
        ),
    }
    return {feed: _corrupt_rows(rng, feed, rows) for feed, rows in clean_rows.items()}


def _corrupt_rows(rng: random.Random, feed: Feed, rows: list[tuple]) -> list[tuple]:
    corrupted_rows = []
    for row in rows:
        for _ in range(rng.choice([1, 1, 2, 4])):
            values = [
                (
                    rng.choice(
                        [
                            None,
                            "",
                            rng.choice(
                                EDGE_CASE_VALUES.get(data_type, EDGE_CASE_TEXTS)
                            ),
                        ]
                    )
                    if rng.random() < 0.12
                    else value
                )
                for value, data_type in zip(row, feed.kinds.values())
            ]
            corrupted_rows += [(*values, rng.choice(LOAD_TIMES))] * rng.choice(
                [1, 1, 1, 2]
            )
    rng.shuffle(corrupted_rows)
    return corrupted_rows
