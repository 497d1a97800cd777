"""Tests that substring deduplication matches a brute-force sliding-window implementation."""

import os
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from starshelf.llm.suffix_dedup import job
from starshelf.llm.suffix_dedup.job import remove_duplicate_substrings
from starshelf.llm.suffix_dedup.merge import merge_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edited,
    generate_text,
)


def brute_force_dedup(texts: dict, length: int) -> dict:
    """Return the deduplicated bytes and the number of removed spans for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        results[doc_id] = bytes(
            byte for byte, removed in zip(data, mask) if not removed
        ), (b"\0" + mask).count(b"\0\1")
    return results


def assert_matches_brute_force(spark, texts, length, **options):
    ids = random.Random(0).sample(range(-(2**40), 2**40), len(texts))
    rows = collect_by_id(
        remove_duplicate_substrings(
            documents(spark, texts, ids), min_length=length, **options
        )
    )
    actual = {
        doc_id: (row.kept_bytes, len(row.removed)) for doc_id, row in rows.items()
    }
    assert actual == brute_force_dedup(dict(zip(ids, texts)), length)


def make_overlapping_texts(seed):
    rng = random.Random(seed)
    originals = [
        generate_text(rng, rng.randint(1, 300), rng.choice(["aa", "cc"]))
        for _ in range(40)
    ]
    passage = generate_text(rng, 60)
    overlaps = [
        f"{generate_text(rng, 20)}{passage[: rng.randint(90, 130)]}{generate_text(rng, 20)}"
        for _ in range(60)
    ]
    near_dups = [edited(rng, text, 3) for text in originals[:20]]
    periodic = ["a" * 99, "b" * 100, "c" * 101, "xy" * 400, "\0" * 250, passage * 3]
    return (
        originals
        + originals[:5] * 3
        + overlaps
        + near_dups
        + periodic
        + EDGE_CASE_TEXTS
    )


def front_encode(strings):
    return [
        (lcp := len(os.path.commonprefix([previous, string])), string[lcp:], string)
        for previous, string in zip([b"", *strings], strings)
    ]


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=8), max_size=9
    )
)
def test_loser_tree_sorts_and_reports_common_prefixes(runs):
    expected = front_encode(sorted(string for run in runs for string in run))
    merged = list(merge_runs([front_encode(sorted(run)) for run in runs]))
    assert merged == [(lcp, string, string) for lcp, _, string in expected]


def test_loser_tree_does_not_rescan_common_prefix():
    class BytesSpy(bytes):
        reads = 0

        def __radd__(self, prefix):
            return BytesSpy(bytes(prefix) + bytes(self))

        def __getitem__(self, index):
            BytesSpy.reads += isinstance(index, int)
            return bytes(self)[index]

    strings = [b"p" * 200 + b"%03d" % number for number in range(400)]
    runs = [
        [
            (lcp, BytesSpy(suffix), tag)
            for lcp, suffix, tag in front_encode(strings[i::8])
        ]
        for i in range(8)
    ]
    assert [string for _, string, _ in merge_runs(runs)] == strings
    # The common prefix is scanned once per run. Subsequent comparisons read only a few digits.
    assert 0 < BytesSpy.reads <= 2 * (8 * 200 + 400 * 3 * 3)


@pytest.mark.parametrize(
    "options", [{}, {"bucket_bytes": 3000}, {"bucket_bytes": 3000, "fan_out": 3}]
)
def test_matches_brute_force_across_bucket_sizes_and_fan_outs(spark, options):
    assert_matches_brute_force(spark, make_overlapping_texts(1), 100, **options)


@pytest.mark.parametrize("length", [1, 5, 12, 255])
def test_matches_brute_force_on_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab\0", k=rng.randint(0, 400))) for _ in range(60)]
    assert_matches_brute_force(
        spark, texts + [text[7:] for text in texts[:10]], length, bucket_bytes=2000
    )


def test_redistributing_hot_keys_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(job, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(job, "_HOT_SHARE", 0.01)
    texts = make_overlapping_texts(2)
    encoded = (
        documents(spark, texts)
        .dropna()
        .select(col("doc_id").alias("id"), col("text").cast("binary"))
    )
    assert len(job._find_hot_routing_keys(encoded, 100, 5000)) > 10
    assert_matches_brute_force(spark, texts, 100, bucket_bytes=5000, fan_out=5)


def test_very_long_texts(spark):
    rng = random.Random(3)
    text = generate_text(rng, 50_000)
    assert_matches_brute_force(
        spark, [text + edited(rng, text, 500), "z" * 300_000], 100
    )


def test_splitting_multibyte_character_yields_valid_text(spark):
    row = collect_by_id(
        remove_duplicate_substrings(
            documents(spark, ["abcdé", "xabcdèy"]), min_length=5
        )
    )[1]
    assert (row.n_bytes, row.removed, row.kept_bytes, row.kept_text) == (
        8,
        [(1, 6)],
        b"x\xa8y",
        "xy",
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    docs = documents(spark, ["abcdefgh"] * 5, [1, 1, 2, 2, None])
    docs = docs.withColumns(
        {name: lit(7) for name in ("id", "start", "_spans", "_computed", "n_bytes")}
    )
    rows = remove_duplicate_substrings(docs, min_length=4).orderBy("doc_id").collect()
    assert [(row.doc_id, row.kept_text) for row in rows] == [(None, "abcdefgh")] + [
        (1, "abcdefgh")
    ] * 2 + [(2, "")] * 2
    assert {
        (row.id, row.start, row["_spans"], row["_computed"], row.n_bytes)
        for row in rows
    } == {(7, 7, 7, 7, 8)}


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
