"""Tests that shards are balanced, slots are contiguous and label propagation co-locates linked rows."""

import random
from collections import Counter, defaultdict

from pyspark.sql.functions import lit

from starshelf.llm.queries import balanced_shards
from starshelf.llm.sharding import assign_shards, link_exact_duplicates
from starshelf.sources.tables import create_local_df
from tests.llm.corpus import collect_by_id, documents


def validate_shard_sizes(rows):
    """Assert that each shard's slots are contiguous from zero and return the total size per shard."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_balances_sample_documents_and_colocates_duplicates(spark, data_folders):
    sharded = balanced_shards(spark, data_folders["sf0.1"])
    rows = collect_by_id(sharded).values()
    shard_sizes = validate_shard_sizes(rows)
    assert len(rows) == 10_000 and sorted(shard_sizes) == list(range(24))
    assert max(shard_sizes.values()) <= 1.02 * min(shard_sizes.values())
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )
    assert "Python" not in sharded._jdf.queryExecution().executedPlan().toString()


def test_label_propagation_reduces_edge_cut_within_shard_capacity(spark):
    rng = random.Random(0)
    edges = [
        (node, rng.randrange(node % 12, 480, 12))
        for node in range(480)
        for _ in range(4)
    ]
    docs = create_local_df(
        spark, [(node, 10) for node in range(480)], "doc_id bigint, size int"
    )
    links = create_local_df(spark, edges, "source int, target int")

    def count_cut_edges(max_steps):
        sharded = collect_by_id(
            assign_shards(docs, links, 4, slack=0.2, max_steps=max_steps)
        )
        assert max(validate_shard_sizes(sharded.values()).values()) <= 1.2 * 1200
        return sum(
            sharded[source].shard != sharded[target].shard for source, target in edges
        )

    assert count_cut_edges(8) < 0.5 * count_cut_edges(0)


def test_splits_group_exceeding_shard_capacity(spark):
    docs = documents(
        spark,
        ["same" if doc_id % 3 == 0 else f"text {doc_id}" for doc_id in range(3000)],
    )
    rows = collect_by_id(
        assign_shards(docs.withColumn("size", lit(1)), link_exact_duplicates(docs), 12)
    ).values()
    assert max(validate_shard_sizes(rows).values()) <= 254
    assert len(rows) == 3000


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    docs = create_local_df(
        spark,
        [(1, 5), (1, 5), (2, None), (3, -4), (None, 5), (None, 5)],
        "doc_id bigint, size int",
    )
    docs = docs.withColumns(dict.fromkeys(["id", "row", "n", "shard"], lit("mine")))
    links = create_local_df(
        spark,
        [(1, 2), (2, 1), (3, 3), (3, 99), (None, 1)],
        "source bigint, target bigint",
    )
    sharded = assign_shards(docs, links, 2).collect()
    assert len(sharded) == 6 and validate_shard_sizes(sharded).keys() == {0, 1}
    assert len({row.shard for row in sharded if row.doc_id in (1, 2)}) == 1
    assert {(row.id, row.row, row.n) for row in sharded} == {("mine",) * 3}
    assert assign_shards(docs.limit(0), links.limit(0), 2).collect() == []
