"""Detect near-duplicate documents with SimHash (Charikar, 2002) and an exact Hamming distance search.

Fingerprints are deduplicated, then bucketed into cells so that any two within the radius share a cell: they differ
in at most ``radius`` bit slices, so they must match on the remaining slices (Manku, Jain and Das Sarma, 2007).
Each cell is sorted by popcount and compared tile by tile using XOR and a bit count. Fingerprints whose popcounts
differ by more than the radius cannot match, so those tile pairs are skipped.
"""

import math
from collections.abc import Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, pmod, xxhash64

from starshelf.llm.batches import (
    iter_text_chunks,
    make_unique_column_name,
    to_utf8_bytes,
    with_computed_columns,
)
from starshelf.llm.linking import (
    split_block_sides,
    group_into_blocks,
    find_oversized_groups,
    find_connected_components,
    compute_spanning_links,
)
from starshelf.operators.skew import skew_join
from starshelf.sources.scratch import materialize, replace_stage

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
SEED = 42
CELL_ROWS = 4096

_TILE_ROWS = 256


def cluster_by_simhash(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return each row's ``id``, 64-bit ``fingerprint`` and ``component_id`` (its connected component's smallest id).

    Fingerprints are linked when they differ in at most ``radius`` bits. Null texts and texts without words have
    fingerprint 0 and are linked as usual. A row with a null id creates no links; it gets the component of its
    fingerprint, or null if there is none.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.array(
                [simhash(text, shingle_words) for text in texts.to_pylist()], np.int64
            )
        ]

    texts = docs.select(
        col(id_column).cast("bigint").alias("id"),
        to_utf8_bytes(text_column).alias("text"),
    )
    fingerprints = materialize(
        with_computed_columns(
            texts, [col("text")], "fingerprint bigint", lambda: compute_fingerprints
        ).drop("text")
    )
    nodes = materialize(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("id").alias("node"))
    )
    with_components = nodes.join(
        find_connected_components(find_near_duplicate_links(nodes, radius, cell_rows)),
        "node",
        "left",
    )
    clusters = replace_stage(
        nodes,
        with_components.select(
            "fingerprint", coalesce("smallest", "node").alias("component_id")
        ),
    )
    return skew_join(fingerprints, clusters, "fingerprint", "left").select(
        "id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each cluster. Rows with a null id are always kept."""
    clusters = cluster_by_simhash(docs, id_column, text_column, shingle_words, radius)
    join_key = make_unique_column_name(docs, "copy")
    duplicate_ids = materialize(
        clusters.filter(col("id") != col("component_id")).select(
            col("id").alias(join_key)
        )
    )
    deduplicated = docs.join(
        duplicate_ids, col(id_column) == col(join_key), "left_anti"
    )
    has_id = col(id_column).isNotNull()
    if (
        docs.filter(has_id)
        .groupBy(col(id_column).alias("id"))
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    ):
        return deduplicated
    return (
        deduplicated.filter(has_id)
        .dropDuplicates([id_column, text_column])
        .union(docs.filter(~has_id))
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def find_near_duplicate_links(
    nodes: DataFrame, radius: int = HAMMING_RADIUS, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return spanning links (``source``, ``target``) that connect nodes with fingerprints within ``radius`` bits."""
    if not 0 <= radius <= 16:
        raise ValueError("radius must be between 0 and 16 bits")
    n_cells = nodes.count() // cell_rows + 1
    band_keys = [
        col("fingerprint").bitwiseAND(lit(mask))
        for mask in _build_band_masks(radius, n_cells)
    ]
    cells = [
        pmod(xxhash64(key), lit(n_cells)) + band * n_cells
        for band, key in enumerate(band_keys)
    ]
    bucketed = nodes.select("node", "fingerprint", explode(array(*cells)).alias("cell"))
    blocks = group_into_blocks(
        bucketed,
        "cell",
        "fingerprint",
        find_oversized_groups(bucketed, "cell", 2 * cell_rows),
    )
    return blocks.applyInArrow(
        lambda block: _compare_block(block, radius), "source bigint, target bigint"
    )


def find_candidate_tile_pairs(
    left_counts: np.ndarray, right_counts: np.ndarray, radius: int
) -> np.ndarray:
    """Return the start offsets of tile pairs whose popcount ranges are within ``radius``. Counts must be sorted."""

    def get_tile_ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.arange(0, len(counts), _TILE_ROWS)
        return counts[starts].astype(int), counts[
            np.minimum(starts + _TILE_ROWS, len(counts)) - 1
        ].astype(int)

    (left_low, left_high), (right_low, right_high) = get_tile_ranges(
        left_counts
    ), get_tile_ranges(right_counts)
    gaps = np.maximum(left_low[:, None] - right_high, right_low - left_high[:, None])
    return np.argwhere(gaps <= radius) * _TILE_ROWS


def _iter_shingles(text: bytes, n: int) -> Iterator[Iterator[bytes]]:
    words, n_words = [], 0
    for chunk in iter_text_chunks(text):
        chunk_words = chunk.lower().split()
        words, n_words = words[
            max(0, len(words) - n + 1) :
        ] + chunk_words, n_words + len(chunk_words)
        yield map(b" ".join, zip(*(words[shift:] for shift in range(n))))
    if 0 < n_words < n:
        yield iter([b" ".join(words)])


def _build_band_masks(radius: int, n_cells: int) -> list[int]:
    """Build masks so fingerprints within ``radius`` match on at least one, each wide enough to fill cells evenly."""
    needed_bits = min(math.log2(n_cells) + 3, 40)
    n_slices = next(
        n for n in count(radius + 1) if 64 * (n - radius) / n >= needed_bits
    )
    slices = [
        sum(1 << bit for bit in range(first_bit, 64, n_slices))
        for first_bit in range(n_slices)
    ]
    return [
        (sum(band_slices) + 2**63) % 2**64 - 2**63
        for band_slices in combinations(slices, n_slices - radius)
    ]


def _compare_block(block: pa.Table, radius: int) -> pa.Table:
    def sort_by_popcount(side: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bits = side["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(np.bitwise_count(bits), kind="stable")
        return (
            side["node"].to_numpy()[order],
            bits[order],
            np.bitwise_count(bits[order]),
        )

    left, right = split_block_sides(block)
    (left_nodes, left_bits, left_counts), (right_nodes, right_bits, right_counts) = map(
        sort_by_popcount, (left, right)
    )
    links, n_buffered = [], 0
    for i, j in find_candidate_tile_pairs(left_counts, right_counts, radius).tolist():
        if left is right and i > j:
            continue
        is_match = (
            np.bitwise_count(
                left_bits[i : i + _TILE_ROWS, None] ^ right_bits[j : j + _TILE_ROWS]
            )
            <= radius
        )
        rows, columns = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
        links.append(np.stack([left_nodes[i + rows], right_nodes[j + columns]]))
        n_buffered += len(rows)
        if n_buffered > 16 * block.num_rows:
            links = [compute_spanning_links(links)]
            n_buffered = 0
    return pa.table(list(compute_spanning_links(links)), ["source", "target"])
