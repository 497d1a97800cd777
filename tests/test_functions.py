"""Tests for column expressions on hand-picked values. The malformed strings are synthetic."""

import ast
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, DoubleType

from starshelf.functions import catalog, numbers, reviews, text, vectors
from starshelf.functions.literals import decode_literal
from starshelf.sources.schemas import PRODUCTS_SCHEMA
from starshelf.sources.tables import create_local_df
from tests.samples import NAN


@pytest.fixture
def evaluate(spark):
    def run(column_fn, values, data_type="string"):
        df = create_local_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return run


@pytest.fixture
def check(evaluate):
    def run(column_fn, cases, data_type="string"):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        assert evaluate(column_fn, [value for value, _ in cases], data_type) == [
            expected for _, expected in cases
        ]

    return run


def make_decoder(column):
    return lambda value: decode_literal(value, PRODUCTS_SCHEMA[column].dataType)


def test_vote_parsing_requires_well_formed_pair(check):
    malformed = [
        None,
        "",
        "[1, 2] ",
        "[1, 2]\n",
        "[1]",
        "[1, 2, 3]",
        "[-1, 2]",
        "[1.0, 2]",
        "[1234567890, 1]",
    ]
    check(
        reviews.helpful_votes, {"[2, 3]": 2, "[ 007,1 ]": 7, **dict.fromkeys(malformed)}
    )
    check(
        reviews.total_votes,
        {"[2, 3]": 3, "[0,999999999]": 999999999, **dict.fromkeys(malformed)},
    )
    check(reviews.is_vote_pair, {"[2, 3]": True, **dict.fromkeys(malformed, False)})


def test_review_year_parses_four_trailing_digits(check):
    no_year = [None, "", "019", "2019 ", "2019\n", "9 3, 19", "-201", "1e10", "٢٠١٩"]
    check(
        reviews.review_year,
        {"09 3, 2019": 2019, "12019": 2019, "🎁 0000": 0, **dict.fromkeys(no_year)},
    )


def test_epoch_year_ignores_leap_days_but_utc_date_does_not(check):
    last_day_of_2012 = 1356912000.0
    check(
        reviews.epoch_year,
        {last_day_of_2012: 2013, -1.0: 1969, NAN: None, None: None},
        "double",
    )
    check(
        reviews.utc_date,
        {last_day_of_2012: date(2012, 12, 31), -0.5: date(1969, 12, 31), NAN: None},
        "double",
    )


def test_numbers_are_parsed_strictly(check):
    rejected = [
        " 1",
        "1 ",
        "1\n",
        "1.",
        ".5",
        "1,5",
        "1d",
        "0x10",
        "Infinity",
        "NaN",
        "1e999",
        "",
        None,
    ]
    check(
        numbers.parse_number,
        {"007": 7.0, "-2.50": -2.5, "+1E3": 1000.0, **dict.fromkeys(rejected)},
    )


def test_integer_parsing_truncates_toward_zero_within_int64_range(check):
    cases = {
        "1.5e9": 1500000000,
        "-2.7": -2,
        "0.9": 0,
        "1e-999999999": 0,
        "9007199254740993": 9007199254740993,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(["9223372036854775808", "1e30", "1e999999999", "pending"]),
    }
    check(numbers.parse_whole_number, cases)


def test_rounding_matches_numpy_and_normalizes_negative_zero(evaluate):
    values = [1.015, 0.125, 0.135, 2.675, -1.005, 1234.5678]
    assert (
        evaluate(numbers.round_half_even, values, "double")
        == np.round(values, 2).tolist()
    )
    assert str(evaluate(numbers.round_half_even, [-0.001], "double")) == "[0.0]"


@pytest.mark.parametrize("per_doubling", [2**10, 2**31])
def test_log_scale_buckets_are_monotonic(evaluate, per_doubling):
    rng = random.Random(0)
    values = [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(500)]
    values += [
        0.0,
        5e-324,
        -5e-324,
        1.7e308,
        1.0,
        np.nextafter(1, 0),
        np.nextafter(1, 2),
    ]
    buckets = evaluate(
        lambda value: numbers.log_scale_bucket(value, per_doubling),
        sorted(values),
        "double",
    )
    assert buckets == sorted(buckets)


def test_literals_round_trip_from_python(evaluate):
    rng = random.Random(0)

    def random_name():
        return "".join(
            rng.choices("ab '\"\\x40u,[]{}:\n\té\xa0特\x01", k=rng.randint(0, 8))
        )

    paths = [
        [
            [random_name() for _ in range(rng.randint(0, 3))]
            for _ in range(rng.randint(0, 3))
        ]
        for _ in range(200)
    ]
    maps = [{random_name(): names for names in path} for path in paths]
    for serialize in (repr, ascii):
        assert evaluate(make_decoder("categories"), map(serialize, paths)) == paths
        assert evaluate(make_decoder("related"), map(serialize, maps)) == maps


def test_long_literals_are_decoded_without_truncation(evaluate):
    literal = repr(
        {"also_viewed": [f"K{n}" for n in range(50_000)], "long": ["a\\'b" * 50_000]}
    )
    assert evaluate(make_decoder("related"), [literal]) == [ast.literal_eval(literal)]


@pytest.mark.parametrize(
    ("column", "texts"),
    [
        (
            "sales_rank",
            [
                "{'A': 1",
                "{'A': None}",
                "{'A': '1'}",
                "{'A': 1.0}",
                "{'A': 1, 'B': 2147483648}",
                "6 * 7",
            ],
        ),
        (
            "categories",
            [
                "['A']",
                "[[None]]",
                "[[u'A']]",
                "[[1]]",
                "[['A']] x",
                r"[['\q']]",
                r"[['\x4']]",
                "{}",
            ],
        ),
        (
            "related",
            [
                "dict()",
                "[]",
                "{'a': null}",
                "{'a': 'P1'}",
                "{a: []}",
                "__import__('os').getcwd()",
            ],
        ),
    ],
)
def test_malformed_literals_decode_to_null(evaluate, column, texts):
    assert evaluate(make_decoder(column), texts) == [None] * len(texts)


def test_rejects_unsupported_literal_types(spark):
    with pytest.raises(TypeError):
        decode_literal(col("value"), ArrayType(DoubleType()))


def test_category_extraction_handles_null_and_empty_paths(evaluate):
    paths = [None, [], [[]], [None, ["B"]], [[None]], [[""]], [["A", "x"], ["B"]]]
    assert evaluate(catalog.first_category, paths, "array<array<string>>") == [
        *[None] * 5,
        "",
        "A",
    ]
    assert evaluate(catalog.top_category, paths, "array<array<string>>") == [
        *[None] * 6,
        "A",
    ]


def test_category_nodes_are_distinct_and_stop_at_null_or_empty_level(check):
    paths = [["A", "B"], None, ["A", "", "C"], ["D", None, "E"], [""]]
    check(
        catalog.category_nodes,
        [(paths, [(1, "A"), (2, "A > B"), (1, "D")])],
        "array<array<string>>",
    )


def test_all_related_skips_null_arrays(check):
    cases = [([("a", None), ("b", ["P1", None])], ["P1", None]), ([], []), (None, None)]
    check(catalog.all_related, cases, "map<string,array<string>>")


def test_tokenization_lowercases_and_splits_on_spaces(evaluate):
    titles = ["", " Red  PIANO, ", "a\tB\xa0C", "ÉL Niño НОВЫЙ 🎁", "İ ΟΔΟΣ"]
    assert evaluate(text.tokens, [*titles, None]) == [
        *[title.lower().split(" ") for title in titles],
        None,
    ]


def test_comparison_keys_have_bounded_length_and_depend_on_full_text(evaluate):
    texts = ["", "a", "a" * 31, "a" * 32, "a" * 9999 + "b", "a" * 9999 + "c"]
    keys = [bytes(key) for key in evaluate(text.comparison_key, texts)]
    assert len(set(keys)) == len(texts) and max(map(len, keys)) == 32


def test_vector_helpers(check):
    completeness_cases = [
        ([1.0, NAN], False),
        ([None, 1.0], False),
        ([1.0], False),
        (None, False),
        ([0.0, 1.0], True),
    ]
    check(
        lambda value: vectors.is_complete_vector(value, 2),
        completeness_cases,
        "array<double>",
    )
    cosine_cases = [([3.0, 4.0], 0.6), ([0.0, 0.0], None)]
    check(
        lambda value: vectors.cosine(value, lit([2.0, 0.0])),
        cosine_cases,
        "array<double>",
    )
