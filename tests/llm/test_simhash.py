"""Tests that SimHash clusters match a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from starshelf.llm.linking import find_connected_components
from starshelf.llm.simhash import (
    find_near_duplicate_links,
    find_candidate_tile_pairs,
    drop_near_duplicates,
    simhash,
    cluster_by_simhash,
)
from starshelf.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edited,
    generate_text,
    min_node_by_component,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & 1).sum()) > len(hashes)
    )


def test_clusters_match_brute_force(spark):
    rng = random.Random(0)
    originals = [generate_text(rng, rng.choice([3, 50, 900])) for _ in range(30)]
    near_dups = [edited(rng, text, 2) for text in originals for _ in range(3)]
    texts = (
        originals
        + [text.upper().replace(" ", "\x0b\n") for text in originals[:5]]
        + near_dups
        + EDGE_CASE_TEXTS
    )
    hashes = [reference_simhash(text) for text in texts]
    expected = min_node_by_component(
        range(len(texts)), lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= 2
    )
    assert any(hashes[node] != hashes[root] for node, root in expected.items())

    rows = collect_by_id(cluster_by_simhash(documents(spark, texts)), "id")
    assert {doc_id: row.fingerprint % 2**64 for doc_id, row in rows.items()} == dict(
        enumerate(hashes)
    )
    assert {doc_id: row.component_id for doc_id, row in rows.items()} == expected


def test_hashes_long_text_without_truncation():
    text = generate_text(random.Random(1), 400_000)
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)
    assert simhash(b"one" + b" " * 3_000_000 + b"two") % 2**64 == reference_simhash(
        "one two"
    )


@pytest.mark.parametrize(
    ("radius", "cell_rows"), [(2, 4096), (2, 20), (3, 100), (0, 100)]
)
def test_components_match_brute_force_with_skewed_cells(spark, radius, cell_rows):
    rng = random.Random(2)
    base_hash = rng.getrandbits(64)
    similar_hashes = {
        base_hash ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 5))
        for _ in range(700)
    }
    hashes = [*similar_hashes, *(rng.getrandbits(64) for _ in range(300))]
    rows = [
        (node, (value + 2**63) % 2**64 - 2**63) for node, value in enumerate(hashes)
    ]
    links = find_near_duplicate_links(
        create_local_df(spark, rows, "node bigint, fingerprint bigint"),
        radius,
        cell_rows,
    )

    actual = {node: node for node in range(len(hashes))} | dict(
        find_connected_components(links).collect()
    )
    assert actual == min_node_by_component(
        range(len(hashes)), lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= radius
    )


def test_prunes_tile_pairs_by_popcount_difference():
    popcounts = np.repeat(np.array([20, 22, 30], np.uint8), 256)
    assert find_candidate_tile_pairs(popcounts, popcounts, 2).tolist() == [
        [0, 0],
        [0, 256],
        [256, 0],
        [256, 256],
        [512, 512],
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = documents(
        spark,
        ["a b c d", "a b c d", "A b  c d", "other", None, "", "no id"],
        [5, 5, 9, 7, 3, 4, None],
    )
    docs = docs.withColumns(
        {
            name: lit("mine")
            for name in ("id", "fingerprint", "component_id", "_copy", "count")
        }
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert collect_by_id(deduped).keys() == {5, 7, 3, None}


def test_empty_table(spark):
    assert cluster_by_simhash(documents(spark, [])).collect() == []


def test_keeps_null_id_rows_while_dropping_duplicates(spark):
    docs = documents(spark, ["the same few words"] * 5, [None, None, 1, 1, 2])
    assert [
        row.doc_id for row in drop_near_duplicates(docs).orderBy("doc_id").collect()
    ] == [None, None, 1]
