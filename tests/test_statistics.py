"""Check the statistical operators against NumPy and pure Python reference implementations."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit

from starshelf.operators import running
from starshelf.operators.correlation import (
    correlation,
    correlation_matrix,
    joined_correlation,
)
from starshelf.operators.distribution import (
    compute_mean_and_median,
    describe,
    describe_columns,
)
from starshelf.operators.inference import with_inferred_types
from starshelf.operators.integrity import summarize_dangling_references
from starshelf.operators.profiling import distinct_counts
from starshelf.operators.ranking import value_counts
from starshelf.sources.tables import create_local_df
from tests.compare import assert_rows
from tests.samples import NAN


def reference_stats(values):
    stddev = np.std(values, ddof=1).item() if len(values) > 1 else None
    return (
        len(values),
        np.mean(values).item(),
        stddev,
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist(),
    )


@pytest.mark.parametrize("fine_slicing_bytes", [0, math.inf])
def test_describe_matches_numpy_in_every_group(spark, monkeypatch, fine_slicing_bytes):
    monkeypatch.setattr(running, "FINE_SLICING_BYTES", fine_slicing_bytes)
    rng = random.Random(0)
    groups = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 9) for _ in range(500)],
        "narrow": [1e6 + rng.random() for _ in range(500)],
        "tied": [float(rng.choice([0, 0, 0, 1, 5])) for _ in range(501)],
        "single": [2.5],
        None: [-1.0, 0.0, 3.0, 4.0],
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, NAN]
    ]
    df = create_local_df(
        spark, [*rows, ("blank", NAN)], "name string, value double"
    ).repartition(5)
    expected = [(name, *reference_stats(values)) for name, values in groups.items()]
    assert_rows(describe(df, "value", ["name"]), [*expected, ("blank", 0, *[None] * 7)])


def test_describe_treats_weights_as_frequencies(spark):
    rows = [(1.0, 3), (2.0, 0), (7.5, 1), (1.0, 2), (9.0, 6)]
    df = create_local_df(spark, [*rows, (None, 4)], "value double, n bigint")
    assert_rows(
        describe(df, "value", weight="n"),
        [reference_stats([value for value, n in rows for _ in range(n)])],
    )


def test_constant_column_has_zero_stddev(spark):
    assert (
        describe(spark.range(999).select(lit(0.1).alias("value")), "value").first()[
            "std"
        ]
        == 0.0
    )


def test_lower_median_is_an_observed_value(spark):
    df = create_local_df(spark, [(4.0,), (1.0,), (3.0,), (2.0,)], "value double")
    assert_rows(compute_mean_and_median(df, "value"), [(2.5, 2.0)])


@pytest.mark.parametrize("approx", [False, True])
def test_describe_columns_returns_one_row_per_column_for_empty_input(spark, approx):
    summary = describe_columns(
        create_local_df(spark, [], "a int, b double"), ["a", "b"], approx
    )
    assert_rows(summary, [(name, 0, *[None] * 7) for name in "ab"])


@pytest.mark.parametrize("widths", [[10], [40, 10], [25, 7]])
def test_running_totals_accumulate_across_range_buckets(spark, widths):
    rows = [
        (key, step, step % 7) for key in ("a", "b", None) for step in range(-20, 80, 3)
    ]
    df = create_local_df(spark, rows, "key string, step int, amount int").repartition(4)
    result = running.running_totals(
        df, ["key"], "step", [floor(col("step") / n) for n in widths], ["amount"]
    )

    def sum_amounts(key, before=math.inf):
        return sum(
            amount for row_key, step, amount in rows if row_key == key and step < before
        )

    assert_rows(
        result,
        [
            (key, step, amount, sum_amounts(key, step), sum_amounts(key))
            for key, step, amount in rows
        ],
    )


def test_value_counts_break_ties_by_code_point(spark):
    values = [
        "b",
        "b",
        "",
        "abcd",
        "abcc",
        "ab",
        "B",
        "Ａ",
        "\U0001f381",
        "z",
        "z",
        "z",
    ]
    df = create_local_df(spark, [(value,) for value in [*values, None]], "value string")
    ranked = sorted(Counter(values).items(), key=lambda entry: (-entry[1], entry[0]))
    assert_rows(
        value_counts(df, "value"),
        [(*entry, rank) for rank, entry in enumerate(ranked, 1)],
    )


def test_distinct_counts_treat_signed_zeros_as_equal(spark):
    df = create_local_df(
        spark,
        [(0.0, None), (-0.0, None), (NAN, None), (1.0, None)],
        "a double, b string",
    )
    assert_rows(distinct_counts(df), [("a", 2, 2), ("b", 0, 0)])


def test_constant_column_has_null_correlation_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select(
        lit(19.99).alias("x"), (col("id") % 5).alias("y")
    )
    assert_rows(correlation(df, "x", "y"), [(1000, None)])


def test_correlation_matrix_uses_complete_pairs_and_is_stable_with_large_offsets(spark):
    rows = [
        (1e9 + 1, 2.0, 5.0),
        (1e9 + 2, 1.0, None),
        (1e9 + 4, 7.0, NAN),
        (None, 9.0, 5.0),
    ]
    cells = correlation_matrix(
        create_local_df(spark, rows, "a double, b double, c double"), ["a", "b", "c"]
    )
    matrix = {(a, b): (n, r) for a, b, n, r in cells.collect()}
    assert (
        matrix["a", "b"]
        == matrix["b", "a"]
        == (3, pytest.approx(np.corrcoef([1, 2, 4], [2, 1, 7])[0, 1]))
    )
    assert (matrix["b", "b"], matrix["c", "c"], matrix["a", "c"]) == (
        (4, 1.0),
        (2, None),
        (1, None),
    )


def test_joined_correlation_matches_numpy_on_joined_pairs(spark):
    rng = random.Random(0)
    left, right = (
        [(key, key + rng.gauss(0, 2)) for key in rng.choices(range(9), k=60)]
        for _ in range(2)
    )
    pairs = [
        (x, y)
        for left_key, x in left
        for right_key, y in right
        if left_key == right_key
    ]
    left_df = create_local_df(
        spark, [*left, (None, 1.0), (1, NAN)], "key int, x double"
    )
    right_df = create_local_df(
        spark, [*right, (None, 9.0), (2, None)], "key int, y double"
    )
    assert_rows(
        joined_correlation(left_df, "x", right_df, "y", "key"),
        [(np.corrcoef(*zip(*pairs))[0, 1],)],
    )


@pytest.mark.parametrize(
    ("known", "expected"), [("AZ", (3, 0, 0, 0)), ("AA", (3, 2, 1, 1))]
)
def test_dangling_references_count_only_non_null_unmatched_keys(spark, known, expected):
    child_df = create_local_df(spark, [("A",), ("Z",), ("Z",), (None,)], "key string")
    assert_rows(
        summarize_dangling_references(
            child_df, create_local_df(spark, known, "key string"), "key"
        ),
        [expected],
    )


def test_types_are_inferred_from_every_value(spark):
    rows = [("1", "1", "1", None)] * 2000 + [("-02", "2.5", "n.a.", None)]
    typed_df = with_inferred_types(
        create_local_df(spark, rows, "a string, b string, c string, d string")
    )
    assert [data_type for _, data_type in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert_rows(typed_df.distinct(), [(1, 1.0, "1", None), (-2, 2.5, "n.a.", None)])
