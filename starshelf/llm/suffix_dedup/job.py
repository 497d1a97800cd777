"""Find and remove duplicate substrings (Lee et al., 2022) using a distributed string merge sort.

Each task sorts the suffixes of its own texts and sends one front-coded run to each bucket (Bingmann, Sanders and
Schimek, 2020). Merging a bucket's runs also yields the longest common prefixes (LCPs), which identify duplicates.
With more buckets than ``fan_out``, runs would be tiny, so they are shuffled in several steps and merged after each.

Frequent substrings do not cause skew. Equal suffixes are deduplicated at every step, and only the earliest is
forwarded. An anchor with very many distinct contexts is replaced by its individual windows, which spread across buckets.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, length, struct

from starshelf.concurrency import shuffle_partitions
from starshelf.llm.batches import (
    to_list_array,
    iter_batch_chunks,
    make_unique_column_name,
    limit_arrow_batch_size,
    to_utf8_bytes,
    with_computed_columns,
)
from starshelf.llm.suffix_dedup.suffixes import (
    Suffixes,
    iter_anchored_suffixes,
    encode_run,
    deduplicate_suffixes,
    merge_overlapping_spans,
    merge_encoded_runs,
    find_duplicate_spans,
    iter_single_window_suffixes,
    argsort_strings,
)
from starshelf.sources.scratch import materialize, short_lived_shuffles

MIN_LENGTH = 100
BUCKET_BYTES = 5 * 2**20
FAN_OUT = 1024

# A task sorts about this many suffixes at a time.
_SORTED_AT_ONCE = 2**17
# An anchor is hot if it exceeds about _HOT_SHARE of a bucket's suffixes, estimated from a sample of the documents.
_HOT_SHARE = 0.25
_SAMPLE_FRACTION = 0.02

# A shuffle message holds either a sorted run or already resolved duplicate spans, which are passed through.
_PARCEL = pa.schema({"bucket": pa.int64(), "run": pa.binary(), "spans": pa.binary()})
_PARCEL_COLUMNS = "bucket bigint, run binary, spans binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_length: int = MIN_LENGTH,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also starts earlier in the input.

    Earlier means in a document with a smaller integer id, or at a lower offset in the same document, including
    overlaps. Substrings never span documents. Adds ``n_bytes``, ``removed`` (maximal removed spans, as ``start`` and
    ``end`` byte offsets), ``kept_bytes``, and ``kept_text``, which also drops any partially removed characters.

    Null text counts as empty. Rows with a null id are excluded from matching and keep their full text. Rows that
    share an id must have the same text; they are treated as one document, and each gets that document's result.
    """
    spans = find_duplicate_substrings(
        docs, id_column, text_column, min_length, bucket_bytes, fan_out
    )
    join_key = make_unique_column_name(docs, "owner")
    spans_column = make_unique_column_name(docs, "spans")
    # The size of a document's collected spans is bounded by its text size, up to a constant factor.
    spans_by_doc = spans.groupBy(col("id").alias(join_key)).agg(
        collect_list(struct("start", "end")).alias(spans_column)
    )
    with short_lived_shuffles(docs.sparkSession):
        spans_by_doc = materialize(spans_by_doc)
    joined = docs.join(spans_by_doc, col(id_column) == col(join_key), "left")
    output_schema = "n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept_bytes binary, kept_text string"
    return with_computed_columns(
        joined,
        [to_utf8_bytes(text_column), col(spans_column)],
        output_schema,
        lambda: _remove_spans,
    ).drop(join_key, spans_column)


def find_duplicate_substrings(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_length: int = MIN_LENGTH,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return the byte spans (``id``, ``start``, ``end``) that :func:`remove_duplicate_substrings` removes.

    Spans may overlap. Each bucket receives the suffixes of about ``bucket_bytes`` of text and needs roughly 30 times
    that in memory.
    """
    if not 1 <= min_length <= 255:
        raise ValueError("min_length must be between 1 and 255 bytes")
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col(id_column).cast("bigint").alias("id"),
        to_utf8_bytes(text_column).alias("text"),
    )
    texts = texts.filter(col("id").isNotNull() & (length("text") >= min_length))
    n_buckets = (
        texts.select(F.sum(length("text"))).first()[0] or 0
    ) // bucket_bytes + 2
    n_steps = math.ceil(math.log(n_buckets, fan_out))
    hot_keys = docs.sparkSession.sparkContext.broadcast(
        _find_hot_routing_keys(texts, min_length, bucket_bytes)
    )
    sorter = _MergeSort(
        min_length, math.ceil(n_buckets ** (1 / n_steps)), n_steps, hot_keys
    )

    # An explicit partition count stops Spark from coalescing partitions that are small but expensive to process.
    n_partitions = max(
        min(shuffle_partitions(docs.sparkSession), 4 * n_buckets), n_buckets // 64
    )
    messages = texts.mapInArrow(sorter.sort_texts, _PARCEL_COLUMNS)
    for step in range(1, n_steps):
        messages = messages.repartition(n_partitions, "bucket").groupBy("bucket")
        messages = messages.applyInArrow(sorter.forwarder(step), _PARCEL_COLUMNS)
    buckets = messages.repartition(n_partitions, "bucket").groupBy("bucket")
    return buckets.applyInArrow(
        lambda bucket: sorter.resolve(bucket), "id bigint, start bigint, end bigint"
    )


@dataclass(frozen=True)
class _MergeSort:
    """Multi-step merge sort. Bucket ids have ``n_steps`` digits in base ``radix``; each step routes on one digit."""

    window: int
    radix: int
    n_steps: int
    hot_routes: Broadcast

    def sort_texts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run the first step: sort a task's suffixes in bounded batches and route the runs to buckets."""
        n_buckets = self.radix**self.n_steps
        for suffixes in _iter_batch_suffixes(batches, self.window):
            first_occurrences, duplicate_spans = deduplicate_suffixes(suffixes)
            suffixes = suffixes.take(first_occurrences)
            routing_keys = suffixes.route()
            source_bucket = int(np.bitwise_xor.reduce(routing_keys)) % n_buckets
            yield _encode_span_message(source_bucket, duplicate_spans)
            for chunk, chunk_keys in self._with_hot_anchors_scattered(
                suffixes, routing_keys
            ):
                order = argsort_strings(chunk.right, chunk.right_length)
                yield self._run_parcels(
                    chunk, order, chunk_keys % n_buckets, source_bucket, step=0
                )

    def forwarder(self, step: int):
        """Return a function for an intermediate step that merges, deduplicates and repartitions a bucket's runs."""

        def merge_and_forward(messages: pa.Table) -> pa.Table:
            source_bucket = messages["bucket"][0].as_py()
            runs, duplicate_spans = _decode_messages(messages)
            output_batches = []
            if runs:
                merged, destination, _ = merge_encoded_runs(runs, self.window)
                first_occurrences, new_spans = deduplicate_suffixes(merged)
                duplicate_spans = np.vstack([duplicate_spans, new_spans])
                output_batches.append(
                    self._run_parcels(
                        merged, first_occurrences, destination, source_bucket, step
                    )
                )
            return pa.Table.from_batches(
                [*output_batches, _encode_span_message(source_bucket, duplicate_spans)]
            )

        return merge_and_forward

    def resolve(self, messages: pa.Table) -> pa.Table:
        """Run the final step: merge a bucket's runs and derive duplicate spans from the LCP lengths."""
        runs, spans = _decode_messages(messages)
        if runs:
            merged, _, lcps = merge_encoded_runs(runs, self.window)
            spans = np.vstack([spans, find_duplicate_spans(merged, lcps)])
        return pa.table(list(merge_overlapping_spans(spans).T), ["id", "start", "end"])

    def _with_hot_anchors_scattered(
        self, suffixes: Suffixes, routing_keys: np.ndarray
    ) -> Iterator[tuple[Suffixes, np.ndarray]]:
        hot_keys = self.hot_routes.value
        is_hot = np.searchsorted(hot_keys, routing_keys, "left") != np.searchsorted(
            hot_keys, routing_keys, "right"
        )
        yield (
            (suffixes.take(~is_hot), routing_keys[~is_hot])
            if is_hot.any()
            else (suffixes, routing_keys)
        )
        yield from iter_single_window_suffixes(suffixes.take(is_hot), _SORTED_AT_ONCE)

    def _run_parcels(
        self,
        suffixes: Suffixes,
        order: np.ndarray,
        destination: np.ndarray,
        source_bucket: int,
        step: int,
    ) -> pa.RecordBatch:
        """Encode one run per distinct lowest digit of ``destination``. ``order`` lists the rows to send, sorted."""
        remaining_digits, lowest_digit = np.divmod(destination, self.radix)
        order = order[np.argsort(lowest_digit[order], kind="stable")]
        digits, starts = np.unique(lowest_digit[order], return_index=True)
        place_value = self.radix**step
        buckets = (
            source_bucket
            + (digits - source_bucket // place_value % self.radix) * place_value
        )
        runs = [
            encode_run(suffixes.take(rows), remaining_digits[rows])
            for rows in np.split(order, starts)[1:]
        ]
        return pa.record_batch([buckets, runs, [None] * len(runs)], schema=_PARCEL)


def _iter_batch_suffixes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[Suffixes]:
    for batch in batches:
        for chunk in iter_batch_chunks(batch):
            yield from iter_anchored_suffixes(
                chunk["id"].to_numpy(),
                chunk["text"].to_pylist(),
                window,
                _SORTED_AT_ONCE,
            )


def _encode_span_message(bucket: int, spans: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [[bucket], [None], [merge_overlapping_spans(spans).astype("<i8").tobytes()]],
        schema=_PARCEL,
    )


def _decode_messages(messages: pa.Table) -> tuple[list[bytes], np.ndarray]:
    spans = np.frombuffer(
        b"".join(messages["spans"].drop_null().to_pylist()), "<i8"
    ).reshape(-1, 3)
    return messages["run"].drop_null().to_pylist(), spans


def _find_hot_routing_keys(
    texts: DataFrame, window: int, bucket_bytes: int
) -> np.ndarray:
    """Return the sorted routing keys of anchors that would skew a bucket. There are at most a few per bucket.

    Sampling only affects how suffixes are routed, never which duplicates are found.
    """

    def count_routing_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_batch_suffixes(batches, window):
            distinct_suffixes = suffixes.take(deduplicate_suffixes(suffixes)[0])
            yield pa.record_batch(
                list(np.unique(distinct_suffixes.route(), return_counts=True)),
                ["route", "n"],
            )

    suffixes_per_bucket = 3 * bucket_bytes / window
    counts = texts.sample(_SAMPLE_FRACTION, seed=0).mapInArrow(
        count_routing_keys, "route bigint, n bigint"
    )
    totals = counts.groupBy("route").agg(F.sum("n").alias("n"))
    hot_keys = totals.filter(
        col("n") > max(1, suffixes_per_bucket * _HOT_SHARE * _SAMPLE_FRACTION)
    )
    return np.sort(hot_keys.select("route").toArrow()["route"].to_numpy())


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    row_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    removed = merge_overlapping_spans(
        np.column_stack(
            [row_indices, *(bound.to_numpy() for bound in spans.flatten().flatten())]
        )
    )
    counts = np.bincount(removed[:, 0], minlength=len(texts))
    sizes, kept_bytes, kept_texts = [], [], []
    for text, doc_spans in zip(
        texts.to_pylist(), np.split(removed[:, 1:], np.cumsum(counts))
    ):
        bounds = [0, *doc_spans.ravel().tolist(), len(text)]
        kept_segments = [
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        ]
        sizes.append(len(text))
        kept_bytes.append(b"".join(kept_segments))
        kept_texts.append(
            "".join(segment.decode(errors="ignore") for segment in kept_segments)
        )
    span_structs = pa.StructArray.from_arrays(
        [pa.array(removed[:, 1]), pa.array(removed[:, 2])], ["start", "end"]
    )
    return sizes, to_list_array(span_structs, counts), kept_bytes, kept_texts
