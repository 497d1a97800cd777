"""Builders for small test tables. All names and texts, including malformed values, are synthetic."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starshelf.sources.schemas import PRODUCTS_SCHEMA, REVIEWS_SCHEMA, TABLE_SCHEMAS

NAN = float("nan")
DELIVERY_DAYS = (date(2025, 3, 3), date(2025, 3, 10), date(2025, 3, 17))


def arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from dict rows using the named table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every table to `data_dir` as Parquet and return the path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def csv_record(fields: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\r\n").writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def review_record(**fields: str) -> str:
    return csv_record([fields.get(name, "") for name in REVIEWS_SCHEMA.names])


def product_record(**fields: str) -> str:
    return csv_record([fields.get(name, "") for name in PRODUCTS_SCHEMA.names])


def write_csv(path: Path, header: Sequence[str], records: Sequence[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(f"{line}\n" for line in [",".join(header), *records]).encode()
    )
    return str(path)


def make_delivery_records(*deliveries: Sequence[str]) -> list[dict]:
    """Build raw record table rows from one list of CSV records per delivery day."""
    dated_records = [
        (day, text) for day, texts in zip(DELIVERY_DAYS, deliveries) for text in texts
    ]
    return [
        {"record_id": n, "delivered_on": day, "csv_text": text}
        for n, (day, text) in enumerate(dated_records)
    ]


def make_examples(count: int, seed: int, first_id: int = 0) -> list[dict]:
    """Generate valid ML examples whose label is determined by the first two features."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(first_id, first_id + count):
        features = [rng.uniform(-1, 1) for _ in range(20)]
        label = 1.0 + 3 * (features[0] > 0) + (features[1] > 0.5)
        rows.append({"row_id": row_id, "features": features, "overall": label})
    return rows


INVALID_EXAMPLES = [
    {"row_id": -1, "features": None, "overall": 3.0},
    {"row_id": -2, "features": [0.0] * 19, "overall": 3.0},
    {"row_id": -3, "features": [0.0] * 21, "overall": 3.0},
    {"row_id": -4, "features": [0.0] * 19 + [NAN], "overall": 3.0},
    {"row_id": -5, "features": [None] + [0.0] * 19, "overall": 3.0},
    {"row_id": -6, "features": [], "overall": 3.0},
    {"row_id": -7, "features": [0.0] * 20, "overall": None},
    {"row_id": -8, "features": [0.0] * 20, "overall": NAN},
]

# The last two names are in code point order; UTF-16 ordering reverses them.
_CATEGORY_NAMES = ["Toys", "toys", "Toys ", "", "A > B", "A", "B", "Ａ", "\U0001f381"]
_TITLES = [
    None,
    "",
    " ",
    "unknown",
    "Unknown",
    "Red  Piano ",
    "RICE\tcooker",
    "Él Niño",
    "x" * 40,
]
_PRICES = [None, None, NAN, 0.0, 0.1, 0.1, 19.99, 19.99, 20.0, 999.98, 999.99]
_VOTES = [
    None,
    "[2, 3]",
    "[ 7 ,1 ]",
    "[999999999,999999999]",
    "[1, 2]\n",
    "[1234567890, 1]",
    "[-1, 2]",
    "[]",
]
_DATES = [
    None,
    "",
    "09 3, 2019",
    "12 31, 2012",
    "01 1, 2024",
    "2019 ",
    "019",
    "0000",
    "1 1, ٢٠١٩",
    "-123",
]
_TIMES = [
    None,
    NAN,
    -86_401.5,
    0.0,
    1356912000.0,
    1356912000.5,
    1704067199.0,
    1704067200.0,
    1710000000.0,
]
_NUMBERS = [
    "",
    "N/A",
    "4",
    "4.0",
    "+5e0",
    "1.5e9",
    "-2.7",
    " 3",
    "3.",
    ".5",
    "1,000",
    "Infinity",
    "1d",
]
_TEXTS = [
    "",
    "null",
    "NULL ",
    " a ",
    'say "hi", twice',
    "two\nlines",
    "back\\slash\\",
    '"',
    "007",
    "🎁",
]
_RANK_LITERALS = [
    "",
    "{}",
    "{'A': 3, \"B's\": -1}",
    "{'A': None}",
    "{'A': '1'}",
    "{'A': 1.0}",
    "{'A': 1",
]
_PATH_LITERALS = [
    "",
    "[]",
    "[[]]",
    "[['']]",
    r"[['Toys', 'Fa\xe7ade'], ['4\\x40']]",
    "['Toys']",
    "[[u'A']]",
]
_RELATED_LITERALS = [
    "",
    "{}",
    "{'also_viewed': ['P1', 'P1', 'Z'], 'b': []}",
    "{'a': [1]}",
    "dict()",
    "[]",
]


def make_sparse_tables() -> dict[str, list[dict]]:
    """Build one or two mostly null rows per table, with no prices, related products or early reviews."""
    return {
        "products": [{"asin": "A"}],
        "reviews": [
            {},
            {"asin": "A", "overall": 4.0, "unix_review_time": 1710000000.0},
        ],
        "review_csv": make_delivery_records([review_record()]),
        "product_csv": make_delivery_records([product_record()], ["unsound"]),
        "product_processed": [{"asin": "A"}],
        "ml_features_train": [{"row_id": 1}],
        "ml_features_test": make_examples(1, seed=0),
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table by sampling from pools of edge-case values."""
    rng = random.Random(seed)
    pick = rng.choice
    asins = [f"P{n}" for n in range(57)] + ["", "Ａ", "\U0001f381"]
    join_keys = [*asins[:40], *["P1"] * 20, None, None, "Z", "p1", "P1 ", "", "Ａ"]
    reviewer_ids = [None, "", "r1", *["R1"] * 8, *[f"R{n}" for n in range(2, 16)]]

    def make_array(pool: Sequence, max_size: int) -> list | None:
        return (
            None
            if rng.random() < 0.15
            else rng.choices(pool, k=rng.randint(0, max_size))
        )

    def make_map(pool: Sequence[str], make_value) -> list | None:
        return (
            None
            if rng.random() < 0.2
            else [(key, make_value()) for key in rng.sample(pool, rng.randint(0, 2))]
        )

    def make_records(make_csv, count: int) -> list[dict]:
        texts = [make_csv() for _ in range(count)] + [
            "too,few",
            make_csv() + ",extra",
            '"one\nfield"',
        ]
        record_ids = rng.sample(range(1000), len(texts))
        return [
            {"record_id": n, "delivered_on": pick(DELIVERY_DAYS), "csv_text": t}
            for n, t in zip(record_ids, texts)
        ]

    products = [
        {
            "asin": asin,
            "sales_rank": make_map(
                _CATEGORY_NAMES, lambda: pick([None, 1, 7, 2**31 - 1])
            ),
            "categories": make_array(
                [make_array([*_CATEGORY_NAMES, None], 3) for _ in range(3)], 3
            ),
            "title": pick(_TITLES),
            "description": pick(
                [None, "y" * 31, "y" * 32, "y" * 99 + "a", "y" * 99 + "b"]
            ),
            "price": pick(_PRICES),
            "related": make_map(
                ["also_viewed", "also_bought"],
                lambda: make_array([*asins, *join_keys[-12:]], 3),
            ),
        }
        for asin in asins
    ]
    reviews = [
        {
            "reviewer_id": pick(reviewer_ids),
            "asin": pick(join_keys),
            "reviewer_name": pick([None, "", "N/A"]),
            "helpful": pick(_VOTES),
            "review_text": pick([None, "", "z" * 500 + "a", "z" * 500 + "b"]),
            "overall": pick([None, NAN, 1.0, 2.0, 3.5, 4.0, 5.0, 5.0]),
            "unix_review_time": pick(_TIMES),
            "review_time": pick(_DATES),
        }
        for _ in range(400)
    ]
    near_dups = [{**review, "review_text": "z" * 500 + "c"} for review in reviews[:20]]

    def make_review_csv() -> str:
        return review_record(
            reviewer_id=pick([*reviewer_ids[1:], "NEW", "NA"]),
            asin=pick(join_keys) or "",
            helpful=pick(_VOTES) or "None",
            review_text=pick(_TEXTS),
            overall=pick(_NUMBERS[:5] + _NUMBERS[6:]),
            summary=pick(_TEXTS),
            unix_review_time=pick(_NUMBERS),
            review_time=pick(_DATES) or "",
        )

    def make_product_csv() -> str:
        return product_record(
            asin=pick([*join_keys, "NEW"]) or "",
            sales_rank=pick(_RANK_LITERALS),
            categories=pick(_PATH_LITERALS),
            title=pick(_TEXTS),
            description=pick(["12", "-007", ""]),
            price=pick(_NUMBERS),
            related=pick(_RELATED_LITERALS),
            brand=pick(["1.5", "1" * 19, ""]),
        )

    return {
        "products": products,
        "reviews": reviews + reviews[:30] + near_dups,
        "review_csv": make_records(make_review_csv, 150),
        "product_csv": make_records(make_product_csv, 150),
        "product_processed": [
            {
                "asin": f"P{n}",
                "title": pick(_TITLES),
                "category": pick([*_CATEGORY_NAMES, None]),
            }
            for n in range(900)
        ],
        "ml_features_train": make_examples(60, seed) + INVALID_EXAMPLES,
        "ml_features_test": make_examples(20, seed + 1) + INVALID_EXAMPLES,
    }
