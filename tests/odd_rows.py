"""Generate small edge-case extracts with many nulls, ties, duplicates and extreme values.

All names, numbers and malformed lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime
from itertools import pairwise

from starhouse.sources import schemas

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

CUSTOMER_IDS = [None, -1, 0, *range(1, 14), 2**40, 2**63 - 1]
CUSTOMER_NUMBERS = [None, "", " ", "k1", " K2", *(f"K{n}" for n in range(1, 14))]
NAMES = [None, "", " ", "Ann", " Ann ", "\tBo"]
NAMES += ["Zoë", "Zoe\u0308", "\uffee", "😀", "O'Hara\\", "x" * 50]
CREATE_DATES = [
    None,
    "n/a",
    "N/A ",
    " n/a",
    "2021-02-30",
    "2021-1-1",
    "0000-01-01",
    "2020-05-05T01",
]
CREATE_DATES += ["2020-05-05", " 2020-05-05 ", "2022-12-31", "1500-03-01"]
PRODUCT_NUMBERS = ["P-1", "P-2", "P-3", "P-4", "p-1", "P-1 ", "Ü-5", ""]
PRODUCT_KEYS = [None, "", "AA", "AA-BB", "AA_BB-P-1", "CC-DD-P-1", "ZZ-ZZ-P-2"]
PRODUCT_KEYS += [f"AA-BB-{number}" for number in PRODUCT_NUMBERS]
TIMESTAMPS = [
    None,
    datetime(2019, 3, 1),
    datetime(2019, 3, 1, 12),
    datetime(2021, 3, 28, 2, 30),
]
TIMESTAMPS += [datetime(2022, 1, 1), datetime(2023, 7, 1, 23, 59, 59)]
INT_DATES = [None, 0, -20200101, 5489, 2020013, 202001011, 20230230, 20231301, 20230100]
INT_DATES += [INT_MIN, INT_MAX]
INT_DATES += 2 * [
    20200229,
    20201231,
    20210101,
    20210328,
    20220131,
    20220201,
    20230701,
    20240615,
]
INT_DUE_DATES = [
    *INT_DATES,
    10000101,
    15821010,
    18991231,
    19000101,
    20500101,
    20500102,
    99991231,
]

VALUES_BY_COLUMN = {
    "cst_id": CUSTOMER_IDS,
    "cst_key": CUSTOMER_NUMBERS,
    "cst_firstname": NAMES,
    "cst_lastname": NAMES,
    "cst_marital_status": [None, "", "S", " m", "Single", "S\t"],
    "cst_gndr": [None, " ", "F", "m ", "Female", "X"],
    "cst_create_date": CREATE_DATES,
    "prd_id": [None, *range(25)],
    "prd_key": PRODUCT_KEYS,
    "prd_nm": [None, "Tent", "tent", " Tent", "Mug", '"Oar"', "Sled", "Tarp", "Kayak"],
    "prd_cost": [None, -7, 0, 99, 100, 500, 501, 1000, 1001],
    "prd_line": [None, "M ", "r", " S", "T", "Q"],
    "prd_start_dt": TIMESTAMPS,
    "prd_end_dt": TIMESTAMPS,
    "sls_ord_num": [None, "", " O1", "o1", *(f"O{n}" for n in range(40))],
    "sls_prd_key": [None, "unknown", *PRODUCT_NUMBERS],
    "sls_cust_id": [*CUSTOMER_IDS, 99],
    "sls_order_dt": INT_DATES,
    "sls_ship_dt": INT_DATES,
    "sls_due_dt": INT_DUE_DATES,
    "sls_sales": [None, -20, 0, 7, 20, 30, 2500, INT_MIN],
    "sls_quantity": [None, -1, 0, 1, 1, 2, 2, 3],
    "sls_price": [None, -10, 0, 10, 10, 333, 1250] * 9 + [INT_MIN, INT_MAX],
    "cid": [None, "", "NAS", "NASK1", "nasK2", " NASK3", "NASNASK4", "K-5", "-K-6-"]
    + CUSTOMER_NUMBERS,
    "bdate": [
        None,
        date(1923, 12, 31),
        date(1924, 1, 1),
        date(1975, 12, 31),
        date(1976, 1, 1),
    ]
    + [date(1995, 6, 1), date(2006, 1, 1), date(2025, 2, 1), date(2025, 2, 2)],
    "gen": [None, "", "F", " male ", "FEMALE", "other"],
    "cntry": [None, " ", "DE", " us", "USA", "GERMANY", " Peru ", "n/a"],
    "id": [None, "AA_BB", "AA_BB", "CC_DD", "aa_bb", "AA"],
    "cat": [None, "Shelter", "Shelter ", " Galley"],
    "subcat": [None, "Tents", " Mugs"],
    "maintenance": [None, "Yes", " no", "n/a"],
}
TABLE_ROW_COUNTS = {
    schemas.CUSTOMERS: 45,
    schemas.PRODUCTS: 50,
    schemas.SALES: 300,
    schemas.DEMOGRAPHICS: 25,
    schemas.LOCATIONS: 20,
    schemas.CATEGORIES: 5,
    schemas.CUSTOMER_DELTA: 25,
    schemas.PRODUCT_DELTA: 12,
    schemas.SALES_DELTA: 25,
}
CORRUPT_FIELD_VALUES = [
    "",
    " 1",
    "1 ",
    "+1",
    "1.0",
    "1e3",
    "٣",
    "-",
    "-0",
    "007",
    "2147483648",
    "9" * 19,
]
CORRUPT_FIELD_VALUES += [
    '"a,b"',
    "2021-02-29",
    "2021-01-01 24:00:00",
    "2021-01-01 10:00:60",
]
CORRUPT_FIELD_VALUES += [
    "2021-01-01T10:00:00",
    "a\rb",
    "😀" * 50,
    "é" * 51,
    "1\r",
    "\ufeff1",
    "a\x00b",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every extract by sampling the values above, with some exact duplicates."""
    rng = random.Random(seed)
    tables = {
        name: _generate_rows(name, row_count, rng)
        for name, row_count in TABLE_ROW_COUNTS.items()
    }
    tables[schemas.CUSTOMER_DELTA] += [
        (n, "K9", "Eve", None, "S", "F", None) for n in (77, -5)
    ]
    tables[schemas.CUSTOMER_DELTA] += tables[schemas.CUSTOMERS][:5]
    lines = [
        line
        for feed in schemas.BRONZE_SCHEMAS
        for line in _generate_feed_lines(feed, tables[feed], rng)
    ]
    for previous_batch, batch in pairwise(schemas.DELTA_BATCHES):
        for feed, name in batch.items():
            resent_rows = tables[previous_batch[feed]][:3]
            tables[name] = (
                _generate_rows(
                    name, TABLE_ROW_COUNTS[schemas.DELTA_BATCHES[0][feed]], rng
                )
                + resent_rows
            )
    tables[schemas.DELTA_BATCHES[1][schemas.CUSTOMERS]] += [
        (99, "K1", "Late", None, "S", "F", None)
    ]
    return {
        **tables,
        schemas.FEED_LINES: [*lines, ("other.csv", 2, "another_feed", "a,b")],
    }


def _generate_rows(table_name: str, row_count: int, rng: random.Random) -> list[tuple]:
    column_values = [
        VALUES_BY_COLUMN[column] for column in schemas.EXTRACT_SCHEMAS[table_name]
    ]
    rows = [tuple(map(rng.choice, column_values)) for _ in range(row_count)]
    return rows + rows[: row_count // 5]


def _generate_feed_lines(
    feed: str, rows: list[tuple], rng: random.Random
) -> list[tuple]:
    header = ",".join(schemas.BRONZE_SCHEMAS[feed])
    lines = ["", "\r", " ", header, header + "\r\r"]
    for row in rows:
        fields = ["" if value is None else str(value) for value in row]
        lines.append(",".join(fields) + rng.choice(["", "\r"]))
        fields[rng.randrange(len(fields))] = rng.choice(CORRUPT_FIELD_VALUES)
        lines.append(",".join(fields))
    rng.shuffle(lines)
    files = {"a.csv": ["\ufeff" + header, *lines[::2]], "b.csv": ["", *lines[1::2]]}
    return [
        (f"{feed}/{path}", line_number, feed, line)
        for path, contents in files.items()
        for line_number, line in enumerate(contents, start=1)
    ]
