"""Builders for small test inputs. All data is synthetic, including the deliberately malformed text."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgermart.schema import EXPORT_TYPES, RAW_COLUMNS, to_ddl
from ledgermart.sources.tables import TABLE_TYPES

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

CATEGORY_RULES = [
    {"product_category": "Storage", "priority": 40, "keywords": ["POT", "BOX"]},
    {
        "product_category": "Seasonal",
        "priority": -1,
        "keywords": ["CHRISTMAS", "ELF", None, ""],
    },
    {"product_category": "Lighting", "priority": 20, "keywords": ["T-LIGHT", "LIGHT"]},
    {"product_category": "Kitchen", "priority": 30, "keywords": ["MUG", "CRÊPE PAN"]},
    {
        "product_category": "Garden",
        "priority": 50,
        "keywords": ["FLOWER POT", "D.I.Y", "RAKE"],
    },
    {"product_category": "Unused", "priority": 60, "keywords": []},
]
COUNTRY_REGIONS = [
    {"country_name": "United Kingdom", "region_name": "UK"},
    {"country_name": "Ireland", "region_name": "Western Europe"},
    {"country_name": "France", "region_name": "Western Europe"},
    {"country_name": "United States", "region_name": "Americas"},
    {"country_name": "Japan", "region_name": "Asia Pacific"},
]

_WORKED_EXAMPLE_CSV = """\
1001,100a," red  mug ",2,2020-01-30,2.5,1,United Kingdom,Web,false,sale
1001,100a," red  mug ",2,2020-01-30,2.5,1,United Kingdom,Web,false,duplicate
1001,100a," red  mug ",2,2020-01-30,2.5,1,United Kingdom,Web,true,quarantined
1001,200,T-LIGHT HOLDER,4,2020-01-30,1.25,1,United Kingdom,Web,false,sale
1001,POST,POSTAGE,1,2020-01-30,18,1,United Kingdom,Web,false,shipping
1002,300,CHRISTMAS MUG,3,2020-01-30,4,2,EIRE,Store,false,cancelled_sale
1002,300,CHRISTMAS MUG,3,2020-01-30,4,2,EIRE,Store,false,duplicate
C1003,300,CHRISTMAS MUG,-3,2020-01-30,4,2,EIRE,Store,false,cancelled_sale
1004,100A,RED MUG,10,2020-01-31,2.5,3,usa,Web,false,sale
1005,100A,RED MUG,10,2020-01-31,2.5,3,usa,App,false,sale
C1006,100A,MUG RED,-10,2020-01-31,2.5,3,usa,Store,false,return
1007,400,FLOWER POT,1,2020-01-31,6,,Atlantis,,false,sale
C1008,400,FLOWER POT,-1,2020-01-31,6,,Atlantis,,false,return
C1009,200,T-LIGHT HOLDER,-4,2020-02-02,1.25,1,United Kingdom,Web,false,return
1010,500,damaged,-5,2020-02-02,0,,United Kingdom,,false,return
C1011,D,Discount,-1,2020-02-02,3,1,United Kingdom,Web,false,discount
A1012,POST,POSTAGE,1,2020-02-02,100,,United Kingdom,,false,bad_debt
1013,bank  charges,Bank Charges,1,2020-02-02,15,,United Kingdom,,false,commission_fee
1014,m,Manual,1,2020-02-02,7,4,RSA,Web,false,manual_adjustment
1015,gift_0001_20,Voucher,1,2020-02-02,20,,United Kingdom,,false,gift_voucher
1016,TEST001,Test,1,2020-02-02,1,4,RSA,Web,false,test
1017,600,,1,2020-02-02,0,,Unspecified,,false,unknown
1018,700,DELIGHT,8,2020-02-02,0.125,4,RSA,Web,,sale
C1019,700,DELIGHT,2,2020-02-02,1,4,RSA,Web,false,return
"""

_TYPICAL_VALUES = {
    "invoice": [str(number) for number in range(100, 125)],
    "stock_code": ["10", "11a", "11A", "12", "13", "14", "15"],
    "description": [
        "RED MUG",
        "red  mug ",
        "RED MUGS",
        "ELF-SHAPED BOX",
        "SHELF",
        "FLOWER POT",
    ],
    "quantity": [1, 1, 2, 2, -1, -2],
    "invoice_date": [
        datetime(2023, 11, 30),
        datetime(2024, 2, 29),
        datetime(2024, 3, 10),
    ],
    "price": [2.5, 2.675],
    "customer_id": [1.0, 1.0, 2.0, 3.0, None],
    "country": ["United Kingdom", "United Kingdom", "France", "EIRE"],
    "channel": ["Web", "Store"],
    "rnd": [False],
}
_EDGE_CASE_VALUES = {
    "invoice": [None, "", " c7", "C100", "c101", "A9", "\ta9", "100 ", "#1"],
    "stock_code": [
        *(
            None,
            "",
            " ",
            "post",
            "\xa0DOT",
            "D",
            "m",
            "b ",
            "CRUK",
            "BANK  CHARGES",
            "TEST001",
        ),
        *(
            "GIFT",
            "GIFT_1",
            "GIFTS",
            "GIFTX1",
            "maß",
            "20",
            "21",
            "22",
            "23",
            "24",
            "25",
        ),
    ],
    "description": [
        *(None, "", " ", "?", "??", "lost?", "Damaged", "DAMAGED BOX", "thrown\t away"),
        *(
            "weiß mug",
            "CRÊPE PAN",
            "D.I.Y KIT",
            "DXIXY KIT",
            "ELF_2",
            "ÉELF",
            "UNKNOWN PRODUCT",
        ),
        *(
            '9" RAKE, 1\\2',
            "TWO\nLINES",
            "TWO\r\nLINES",
            "ONE\rLINE\\",
            "\x1fRED MUG\x85",
        ),
        *("RED 🎁UG", "RED ～UG", "LONG NOTE " * 300, "LONG NOTE " * 300 + "X"),
    ],
    "quantity": [None, 0, 7, -7, 80_000, -80_000],
    "invoice_date": [
        None,
        datetime(2023, 9, 1),
        datetime(2024, 2, 29, 23, 59, 59, 999_999),
        # Falls in a daylight saving gap in the test session's time zone.
        datetime(2024, 3, 10, 2, 30),
    ],
    "price": [
        None,
        0.0,
        -0.0,
        0.001,
        0.125,
        1.015,
        2.501,
        -3.0,
        math.nan,
        math.inf,
        123_456.789,
    ],
    "customer_id": [math.nan, 0.0, -4.0, 7_000_000_001.0, *map(float, range(10, 40))],
    "country": [
        None,
        "",
        " ",
        "france",
        " usa ",
        "Unspecified",
        "Japan",
        "United  Kingdom",
    ],
    "channel": [None, "", " ", " WEB ", "Unknown", "TÉLÉVENTE", "Field\tRep"],
    "rnd": [True, True, None],
}
_NUMBER_TEXTS = [
    *(
        "12",
        "12.0",
        " 6 ",
        "+3",
        "-4",
        "1e2",
        ".5",
        "7.",
        "1.5",
        "1.5E-2",
        "-0",
        "1e19",
        "1e999",
    ),
    *("12d", "1,200", "0x10", "Infinity", "-", ".", "1 2", "\t3", "3\n", "٣"),
    *("NA", "nan", "", None),
]
_CELL_TEXTS = {
    "quantity": _NUMBER_TEXTS,
    "price": _NUMBER_TEXTS,
    "customer_id": _NUMBER_TEXTS,
    "invoice_date": [
        *(
            "2024-02-29",
            "2024-03-10 02:30:00",
            "2024-01-02T23:59:59",
            "2023-02-29",
            "2024-1-2",
        ),
        *(
            "2024-01-02 24:00:00",
            "2024-01-02 10:00:60",
            "2024-01-02 10:00",
            " 2024-01-02",
            "2024",
        ),
        *("2024-01-02\n", "0000-01-01", "next week", "NULL", "", None),
    ],
    "rnd": [
        "True",
        "true",
        "False",
        "false",
        "TRUE",
        "yes",
        "1",
        " true",
        "null",
        "",
        None,
    ],
}


def make_line(**changes) -> dict:
    """Return a default sale line with the given fields overridden."""
    return {
        "invoice": "100",
        "stock_code": "10",
        "description": "RED MUG",
        "quantity": 2,
        "invoice_date": datetime(2024, 1, 15),
        "price": 2.5,
        "customer_id": 1.0,
        "country": "United Kingdom",
        "channel": "Web",
        "rnd": False,
        **changes,
    }


def assign_row_ids(lines: Iterable[dict]) -> list[dict]:
    """Return the lines with a 1-based `source_row`, preserving any existing value."""
    return [
        {"source_row": row_id, **line} for row_id, line in enumerate(lines, start=1)
    ]


def make_delivery(batch_no: int, lines: Iterable[dict]) -> list[dict]:
    """Build one delivery batch. Later batches get lower row ids, which must not affect results."""
    received_at = datetime(2024, 5, 1) + timedelta(weeks=batch_no)
    return [
        {
            "delivery_row": index - 1000 * batch_no,
            "batch_no": batch_no,
            "received_at": received_at,
        }
        | {name: line[name] for name in RAW_COLUMNS}
        for index, line in enumerate(lines)
    ]


def make_export(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    """Build a raw export DataFrame from the lines."""
    return spark.createDataFrame(
        make_arrow_table(assign_row_ids(lines), EXPORT_TYPES), to_ddl(EXPORT_TYPES)
    )


def make_arrow_table(rows: Sequence[dict], column_types: dict[str, str]) -> pa.Table:
    """Build an Arrow table whose schema matches the given Spark column types."""
    schema = pa.schema(
        {name: ARROW_TYPES[spark_type] for name, spark_type in column_types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def add_file(data_dir, table: str, rows: Sequence[dict]) -> Path:
    """Append a Parquet part file to a table in the data directory."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    temp_path = table_dir / "_draft"
    pq.write_table(make_arrow_table(rows, TABLE_TYPES[table]), temp_path)
    return temp_path.rename(path)


def write_data_folder(
    data_dir, lines: Iterable[dict] = (), **tables: Sequence[dict]
) -> str:
    """Write all input tables. The two rule tables default to sample rules, the rest to empty."""
    rows_by_table = {
        "invoice_lines": assign_row_ids(lines),
        "category_rules": CATEGORY_RULES,
        "country_regions": COUNTRY_REGIONS,
        **tables,
    }
    for name in TABLE_TYPES:
        add_file(data_dir, name, rows_by_table.get(name, []))
    return str(data_dir)


def make_worked_example_lines() -> list[dict]:
    """Return example lines covering each rule, with the expected outcome in `fate`."""
    parsers = {
        "quantity": int,
        "invoice_date": datetime.fromisoformat,
        "price": float,
        "customer_id": float,
        "rnd": lambda text: text == "true",
    }
    return assign_row_ids(
        {
            name: parsers.get(name, str)(text) if text else None
            for name, text in record.items()
        }
        for record in csv.DictReader(
            io.StringIO(_WORKED_EXAMPLE_CSV), [*RAW_COLUMNS, "fate"]
        )
    )


def generate_messy_lines(count: int, seed: int) -> list[dict]:
    """Generate random lines, including duplicates and rare stock codes.

    Row ids are shuffled, non-contiguous and may be negative.
    """
    rng = random.Random(seed)
    lines = []
    for _ in range(count):
        line = {
            name: rng.choice(
                (_EDGE_CASE_VALUES if rng.random() < 0.15 else _TYPICAL_VALUES)[name]
            )
            for name in RAW_COLUMNS
        }
        if rng.random() < 0.03:
            line["stock_code"] = f"rare {rng.randrange(1000)}"
        if lines and rng.random() < 0.1:
            line = {**rng.choice(lines), "rnd": line["rnd"]}
        lines.append(line)
    row_ids = rng.sample(range(-count, 2 * count), count)
    return [{**line, "source_row": row_id} for line, row_id in zip(lines, row_ids)]


def generate_messy_deliveries(
    existing_lines: Sequence[dict], count: int, seed: int
) -> list[dict]:
    """Generate three deliveries of new and resent lines, repeating some rows to simulate retries."""
    rng = random.Random(seed)
    lines = [
        *generate_messy_lines(count, seed),
        *rng.sample(existing_lines, count // 10),
    ]
    rng.shuffle(lines)
    rows = [
        row
        for batch in range(3)
        for row in make_delivery(2 * batch + 1, lines[batch::3])
    ]
    for row in rows:
        row["received_at"] = datetime(2024, 3, 10) + timedelta(
            minutes=rng.randrange(300)
        )
    return [*rows, *rng.sample(rows, count // 10)]


def generate_messy_cells(count: int, seed: int) -> list[dict]:
    """Generate rows of raw cell strings in valid and malformed formats."""
    rng = random.Random(seed)
    default_texts = ["plain", " NA ", "NA", "None", "#N/A", "", " ", None]
    return assign_row_ids(
        {name: rng.choice(_CELL_TEXTS.get(name, default_texts)) for name in RAW_COLUMNS}
        for _ in range(count)
    )
