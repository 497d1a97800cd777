"""Tests for distinguishing duplicate reviews from distinct versions. All rows are synthetic."""

import re

import pytest

from starshelf.analytics.reviewers import repeated_reviews
from starshelf.operators import skew
from starshelf.sources.tables import load
from tests.compare import assert_rows
from tests.samples import NAN, write_tables

LONG_TEXT = "z" * 500
# Maps each reviewer ID to two reviews of the same product and the expected number of distinct versions.
CASES = {
    "copies": ({"review_text": LONG_TEXT}, {"review_text": LONG_TEXT}, 1),
    "all null": ({}, {}, 1),
    "NaN and null": ({"overall": NAN}, {"unix_review_time": NAN}, 1),
    "signed zeros": ({"unix_review_time": -0.0}, {"unix_review_time": 0.0}, 1),
    "null and empty": ({}, {"summary": ""}, 2),
    "null and dash": ({}, {"summary": "-"}, 2),
    "other column": ({"review_text": "a"}, {"summary": "a"}, 2),
    "other boundary": (
        {"review_text": "a1:", "summary": "b"},
        {"review_text": "a", "summary": "1:b"},
        2,
    ),
    "other ending": (
        {"review_text": LONG_TEXT + "a"},
        {"review_text": LONG_TEXT + "b"},
        2,
    ),
    "other case": ({"reviewer_name": "a"}, {"reviewer_name": "A"}, 2),
    "other votes": ({"helpful": "[1, 2]"}, {"helpful": "[1,2]"}, 2),
    "other date": ({"review_time": "2019"}, {"review_time": "2019 "}, 2),
    "other time": ({"unix_review_time": 1.0}, {"unix_review_time": 1.5}, 2),
}
REVIEWS = [
    *[
        {"reviewer_id": name, "asin": "A"} | row
        for name, (*rows, _) in CASES.items()
        for row in rows
    ],
    *[
        {"reviewer_id": "", "asin": "", "overall": rating}
        for rating in (5.0, -0.0, None, 5.0, 0.0, NAN)
    ],
    *[{"reviewer_id": "once", "asin": asin} for asin in ("A", "a")],
    *[{}, {"asin": "A"}, {"reviewer_id": "no product"}] * 2,
]


@pytest.fixture
def repeats(spark, tmp_path, every_repeated_key_is_hot, monkeypatch):
    def run(min_hot_rows):
        monkeypatch.setattr(skew, "MIN_HOT_ROWS", min_hot_rows)
        return repeated_reviews(
            load(spark, write_tables(tmp_path, {"reviews": REVIEWS}), "reviews")
        )

    return run


def shuffles(df, capsys):
    """Return (input column count, partition key count) for each shuffle in the physical plan."""
    df.explain("formatted")
    exchanges = re.findall(
        r"Exchange\nInput \[(\d+)\].*\nArguments: (.*)", capsys.readouterr().out
    )
    return [(int(n_columns), keys.count("#")) for n_columns, keys in exchanges]


@pytest.mark.parametrize(
    "min_hot_rows", [2, 3, 100], ids=["all hot", "one hot pair", "none hot"]
)
def test_version_count_compares_all_columns_and_ignores_null_keys(
    repeats, min_hot_rows
):
    pairs_df = repeats(min_hot_rows)
    expected = [
        (name, "A", 2, n_versions, None, None)
        for name, (*_, n_versions) in CASES.items()
    ]
    string_rating_df = pairs_df.withColumn(
        "min_rating", pairs_df["min_rating"].cast("string")
    )
    assert_rows(string_rating_df, [*expected, ("", "", 6, 3, "0.0", 5.0)])
    assert [dtype for _, dtype in pairs_df.dtypes] == [
        "string",
        "string",
        "bigint",
        "bigint",
        "double",
        "double",
    ]


def test_unskewed_input_uses_single_five_column_shuffle(repeats, capsys):
    assert shuffles(repeats(min_hot_rows=100), capsys) == [(5, 2)]


def test_hot_key_is_partitioned_by_version_first(repeats, capsys):
    assert [n_keys for _, n_keys in shuffles(repeats(min_hot_rows=3), capsys)] == [
        2,
        5,
        2,
    ]
