"""Test that MinHash collision rates match the weighted Jaccard similarity."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from starshelf.llm.fingerprints import (
    estimate_similarity,
    compute_minhash_signatures,
    with_fingerprints,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edited, generate_text

TEXT = generate_text(random.Random(0), 300)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        (TEXT, edited(random.Random(1), TEXT, 60)),
        (TEXT, f"{TEXT} {TEXT} {TEXT}"),
        ("a " * 90 + "b " * 10, "a " * 10 + "b " * 90),
        ("a " * 1000, "a " * 900),
        ("a b", "c d"),
    ],
    ids=["edited", "tripled", "same words", "one word", "disjoint"],
)
def test_collision_rate_matches_weighted_jaccard_similarity(left, right):
    weights = Counter(left.split()), Counter(right.split())
    similarity = (weights[0] & weights[1]).total() / (weights[0] | weights[1]).total()
    left_signature, right_signature = compute_minhash_signatures(
        pa.array([left, right]), 6000
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.02
    )


@given(st.lists(st.text("aBé \t\n", max_size=8), min_size=1))
def test_signatures_ignore_whitespace_case_word_order_and_other_rows(texts):
    for text, signature in zip(texts, compute_minhash_signatures(pa.array(texts), 8)):
        assert (
            signature
            == compute_minhash_signatures(
                pa.array([" ".join(sorted(text.lower().split()))]), 8
            )
        ).all()


def test_fingerprint_depends_only_on_text(spark):
    texts = [TEXT, TEXT, generate_text(random.Random(2), 900_000), *EDGE_CASE_TEXTS]
    docs = documents(spark, texts, [None] * len(texts)).withColumn(
        "fingerprint", lit(0)
    )
    rows = with_fingerprints(docs, fingerprint="text").collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.fingerprint
            == compute_minhash_signatures(pa.array([row.text or ""]))
            .astype(">u4")
            .tobytes()
            .hex()
        )
        assert (set(row.fingerprint) == {"0"}) == (not (row.text or "").strip())
    assert with_fingerprints(docs.limit(0), fingerprint="text").collect() == []


def test_estimated_similarity_is_fraction_of_matching_hashes(spark):
    texts = [TEXT.upper(), edited(random.Random(3), TEXT, 50), ""]
    fingerprints_df = with_fingerprints(
        documents(spark, texts).withColumn("base", lit(TEXT)), left="text", right="base"
    )
    rows = (
        fingerprints_df.orderBy("doc_id")
        .select(estimate_similarity(col("left"), col("right")))
        .collect()
    )
    base_signature, *signatures = compute_minhash_signatures(pa.array([TEXT, *texts]))
    assert [similarity for (similarity,) in rows] == [
        1.0,
        (base_signature == signatures[1]).mean(),
        0.0,
    ]
