"""Assign each piece a sequence and an offset, and assemble the sequences."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starshelf.llm.packing.patterns import Pattern, plan_sequences
from starshelf.llm.packing.pieces import SEQUENCE_CAPACITY
from starshelf.operators.running import running_totals
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import create_local_df

# Pieces of the same length are ranked in slices of about this many rows, to avoid task skew on common lengths.
SLICE_ROWS = 100_000

_PLACEMENT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, uses bigint, first_sequence bigint, first_offset bigint"


def pack(pieces_df: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add zero-based ``sequence_id`` and ``offset`` columns to rows with an ``id``, ``piece`` and ``length``.

    Pieces are contiguous within a sequence. Only the length histogram is collected and only the plan is broadcast;
    the capacity bounds the size of both. The n-th piece of a given length gets the plan's n-th slot for that
    length. Duplicate rows each get their own slot. Raises ``ValueError`` if a length is null, below 1 or above
    the capacity.
    """
    materialized_df = materialize(pieces_df)
    histogram = dict(
        materialized_df.groupBy(coalesce("length", lit(0))).count().collect()
    )
    placements_df = create_local_df(
        pieces_df.sparkSession,
        _iter_placements(plan_sequences(histogram, capacity)),
        _PLACEMENT_SCHEMA,
    )

    n_slices = max(histogram.values(), default=0) // SLICE_ROWS + 16
    nested_df = materialized_df.select(
        struct("*").alias("row"), "length", lit(1).alias("n")
    )
    piece_key = struct("row.id", "row.piece")
    ranked_df = running_totals(
        nested_df,
        ["length"],
        piece_key,
        [pmod(xxhash64(piece_key), lit(n_slices))],
        ["n"],
    )

    relative_rank = col("n_before") - col("first_rank")
    assigned_df = ranked_df.join(broadcast(placements_df), "length").filter(
        (relative_rank >= 0) & (col("n_before") < col("end_rank"))
    )
    new_columns = {
        "sequence_id": col("first_sequence")
        + call_function("div", relative_rank, col("uses")),
        "offset": col("first_offset") + relative_rank % col("uses") * col("length"),
    }
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in pieces_df.columns
        if name.lower() not in new_columns
    ]
    return assigned_df.select(
        *passthrough_columns,
        *[column.alias(name) for name, column in new_columns.items()],
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated binary ``ids`` and ``segments`` locating each piece."""
    sorted_parts = sort_array(
        collect_list(struct("offset", "length", "id", "piece", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda part: part.dropFields("ids")).alias("segments"),
        )
    )


def _iter_placements(plan: Counter[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one placement row per pattern and length, with its rank range and its first sequence and offset."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_sequences in sorted(plan.items()):
        offset = 0
        for length, count in Counter(pattern).items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * n_sequences, count, first_sequence, offset
            next_rank[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences
