"""Tests for review cleaning and link repair with snake_case and camelCase columns. All rows are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from starshelf.jobs import cleaning
from starshelf.operators import skew
from starshelf.plans import quality, quality_sql, reviewers
from starshelf.sources.outputs import StoredTable, output_table
from starshelf.sources.schemas import CAMEL_CASE_NAMES, PRODUCTS_SCHEMA, REVIEWS_SCHEMA
from starshelf.streaming import reviewers as live_reviewers
from starshelf.streaming.runner import stream_table
from tests.compare import assert_matches_sql, assert_rows
from tests.samples import NAN, arrow_table, write_tables

VALID_REVIEW = {"reviewer_id": "u", "asin": "A", "overall": 4.0, "review_text": "fine"}
TABLES = {
    "reviews": [
        *[VALID_REVIEW] * 4,
        VALID_REVIEW | {"unix_review_time": NAN},
        VALID_REVIEW | {"review_text": "Fine"},
        VALID_REVIEW | {"reviewer_id": None, "asin": "Z"},
        *[VALID_REVIEW | {"asin": "a", "overall": None}] * 2,
        VALID_REVIEW | {"overall": NAN},
    ],
    "products": [
        {
            "asin": "A",
            "im_url": "a.png",
            "related": {"x": ["B", "b", None, "A", "B", "b"], "y": None, "z": []},
        },
        {"asin": "B", "related": {"x": [None]}},
        {"asin": "C", "related": {}},
        {"asin": "D"},
    ],
}


@pytest.fixture(params=[{}, CAMEL_CASE_NAMES], ids=["snake case", "camel case"])
def data_dir(request, tmp_path):
    for name, rows in TABLES.items():
        table = arrow_table(name, rows)
        renamed = table.rename_columns(
            [request.param.get(column, column) for column in table.column_names]
        )
        (tmp_path / f"{name}.parquet").mkdir()
        pq.write_table(renamed, tmp_path / f"{name}.parquet" / "0.parquet")
    return tmp_path


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with auto-broadcast joins disabled, so even a small catalog is treated as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def read_outputs(spark, output_dir, *names):
    return [output_table(spark, output_dir, name).read() for name in names]


def test_every_review_is_kept_or_quarantined_with_reason(spark, data_dir, monkeypatch):
    monkeypatch.setattr(cleaning, "_COPIES_AT_ONCE", 2)
    outcomes_df = (
        quality.review_cleaning(spark, data_dir, data_dir / "out")
        .groupBy("outcome", "overall")
        .count()
    )
    quarantined = [
        ("copy", 4.0, 4),
        ("missing_key", 4.0, 1),
        ("unknown_product", None, 2),
        ("missing_rating", None, 1),
    ]
    assert_rows(outcomes_df, [("kept", 4.0, 2), *quarantined])

    clean_df, quarantine_df = read_outputs(
        spark, data_dir / "out", "clean_reviews", "clean_reviews_quarantine"
    )
    assert clean_df.schema == REVIEWS_SCHEMA and quarantine_df.columns == [
        *REVIEWS_SCHEMA.names,
        "outcome",
    ]
    rerun_df = cleaning.clean_reviews(
        clean_df.select("asin").distinct(), clean_df, data_dir / "again"
    )
    assert_rows(
        rerun_df.select("review_text", "outcome"), [("fine", "kept"), ("Fine", "kept")]
    )


@pytest.mark.parametrize("folder", ["sf0.01", "awkward", "bare", "empty"])
def test_cleaning_matches_sql_without_broadcast_joins(
    without_broadcasts, data_folders, folder
):
    result_df = quality.review_cleaning(without_broadcasts, data_folders[folder])
    assert_matches_sql(result_df, quality_sql.REVIEW_CLEANING, data_folders[folder])


@pytest.mark.parametrize(
    "min_hot_rows",
    [2, 4, 9, 100],
    ids=["all hot", "one hot pair", "one hot product", "none hot"],
)
def test_edge_case_outcomes_are_independent_of_hot_key_threshold(
    without_broadcasts, tmp_path, every_repeated_key_is_hot, monkeypatch, min_hot_rows
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", min_hot_rows)
    monkeypatch.setattr(cleaning, "_COPIES_AT_ONCE", 2)
    signed_zeros = [
        VALID_REVIEW | {"reviewer_id": "", "overall": zero} for zero in (-0.0, 0.0)
    ]
    blanks = [
        VALID_REVIEW | {"reviewer_id": "v", "review_text": text}
        for text in (None, "", None)
    ]
    invalid = [
        {},
        VALID_REVIEW | {"asin": "Z"},
        VALID_REVIEW | {"reviewer_id": "w", "overall": NAN},
    ]
    tables = {
        "reviews": [VALID_REVIEW] * 5 + signed_zeros + blanks + invalid * 2,
        "products": [{"asin": "A"}, {"asin": "A"}, {}],
    }

    result_df = quality.review_cleaning(
        without_broadcasts, write_tables(tmp_path, tables)
    )
    kept = [("u", "4.0", "kept"), ("", "0.0", "kept"), *[("v", "4.0", "kept")] * 2]
    duplicates = [
        *[("u", "4.0", "copy")] * 4,
        ("", "0.0", "copy"),
        ("v", "4.0", "copy"),
    ]
    rejected = [
        (None, None, "missing_key"),
        ("u", "4.0", "unknown_product"),
        ("w", None, "missing_rating"),
    ]
    assert_rows(
        result_df.selectExpr("reviewer_id", "string(overall)", "outcome"),
        kept + duplicates + rejected * 2,
    )


@pytest.mark.parametrize(
    ("min_hot_rows", "steps"),
    [
        (100, ["Exchange", "Sort"]),
        (10, ["Exchange", "Sort"]),
        (5, ["Exchange", "Sort", "Exchange"]),
    ],
    ids=[
        "none hot",
        "one hot product",
        "one hot pair, whose rows have a shuffle of their own",
    ],
)
def test_full_review_rows_are_shuffled_once(
    without_broadcasts,
    tmp_path,
    every_repeated_key_is_hot,
    monkeypatch,
    capsys,
    min_hot_rows,
    steps,
):
    original_replace = StoredTable.replace_sifted

    def explain_and_replace(table, df, *args):
        df.explain("formatted")
        return original_replace(table, df, *args)

    monkeypatch.setattr(StoredTable, "replace_sifted", explain_and_replace)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", min_hot_rows)
    tables = TABLES | {
        "reviews": [VALID_REVIEW] * 5
        + [VALID_REVIEW | {"reviewer_id": f"u{n}"} for n in range(20)]
    }
    quality.review_cleaning(without_broadcasts, write_tables(tmp_path, tables))
    assert (
        re.findall(r"\) (Exchange|Sort)\nInput .*review_text", capsys.readouterr().out)
        == steps
    )


def test_link_repair_removes_only_broken_links(spark, data_dir):
    repaired_df = quality.catalog_link_repair(spark, data_dir, data_dir / "out")
    link_rows = [
        ("A", "x", ["B", "A", "B"], 3),
        ("A", "y", None, 0),
        ("A", "z", [], 0),
        ("B", "x", [], 1),
    ]
    expected = [*link_rows, ("C", None, None, 0), ("D", None, None, 0)]
    assert_rows(repaired_df, expected)

    catalog_df, removed_df = read_outputs(
        spark, data_dir / "out", "repaired_catalog", "removed_links"
    )
    assert_rows(
        removed_df,
        [
            ("A", "x", 1, "b"),
            ("A", "x", 2, None),
            ("A", "x", 5, "b"),
            ("B", "x", 0, None),
        ],
    )
    assert catalog_df.schema == PRODUCTS_SCHEMA
    assert_rows(
        catalog_df.filter("asin > 'B'").select("asin", "related"),
        [("C", {}), ("D", None)],
    )
    assert_rows(catalog_df.select("im_url").dropna(), [("a.png",)])
    assert_rows(
        cleaning.repair_links(catalog_df, data_dir / "again"),
        [(*row[:3], 0) for row in expected],
    )


def test_batch_and_streaming_support_both_column_naming_styles(spark, data_dir):
    expected = [("u", 9, 4.0, None, 0, 0)]
    assert_rows(reviewers.reviewer_profiles(spark, data_dir), expected)
    stream = stream_table(spark, data_dir / "reviews.parquet", "reviews")
    live_reviewers.start_profiles(stream, data_dir / "out").awaitTermination()
    assert_rows(live_reviewers.read_profiles(spark, data_dir / "out"), expected)


@pytest.mark.parametrize(
    ("name", "column"), [("reviews", "summary"), ("products", "brand")]
)
def test_rejects_table_with_missing_column(spark, tmp_path, name, column):
    for table, rows in TABLES.items():
        pq.write_table(
            arrow_table(table, rows).drop_columns([column] * (table == name)),
            tmp_path / f"{table}.parquet",
        )
    with pytest.raises(ValueError, match=f"lacks {column}"):
        quality.review_cleaning(spark, tmp_path)
