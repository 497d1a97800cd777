"""Test that packing preserves every token, respects capacity and uses a near-optimal number of sequences."""

import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starshelf.llm.packing.job import assemble_sequences, pack
from starshelf.llm.packing.patterns import (
    pack_best_fit_decreasing,
    plan_sequences,
    iter_relaxations,
)
from starshelf.llm.packing.pieces import build_text_encoder, tokenize_into_pieces
from starshelf.llm.tables import PACKING_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [
    "<|endoftext|>",
    "'s",
    "'LL",
    "Σ",
    "İ",
    "ß",
    "É",
    "́",
    "\x1c",
    "\x85",
    " ",
    *"aZ.,!7 \n",
]


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return tokenizer, build_text_encoder(tokenizer)


def get_slots(plan):
    slots_by_length = Counter()
    for pattern, count in plan.items():
        for length in pattern:
            slots_by_length[length] += count
    return slots_by_length


@settings(max_examples=500, deadline=None)
@given(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_token_ids_match_reference_tokenizer(encoders, text):
    tokenizer, encode = encoders
    assert (
        np.frombuffer(encode(text.encode()), "<u4").tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@settings(max_examples=50, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**11)))
def test_plan_has_exactly_one_slot_per_piece(histogram):
    plan = plan_sequences(histogram, 40)
    assert get_slots(plan) == histogram
    assert all(0 < sum(pattern) <= 40 and count > 0 for pattern, count in plan.items())


def test_linear_program_finds_optimum_for_greedy_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert pack_best_fit_decreasing(histogram, 100, {}).total() == 11_000
    assert plan_sequences(histogram, 100).total() == 9000


def test_lp_relaxation_converges_to_lower_bound():
    histogram = dict.fromkeys(range(100, 260), 500)
    *_, (pattern_counts, lower_bound) = islice(iter_relaxations(histogram, 512), 40)
    assert sum(pattern_counts.values()) == pytest.approx(lower_bound, rel=0.01)
    assert lower_bound <= plan_sequences(histogram, 512).total() <= 1.01 * lower_bound


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(0)
    texts = (
        [generate_text(rng, rng.randint(1, 90)) for _ in range(300)]
        + EDGE_CASE_TEXTS
        + ["a " * 127, "a " * 128, "a " * 600_000]
    )
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    sequences = assemble_sequences(
        pack(tokenize_into_pieces(documents(spark, texts), path, capacity=128), 128)
    ).collect()

    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        token_ids, end = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for offset, length, doc_id, piece_index in sequence.segments:
            assert offset == end and piece_index not in pieces_by_doc[doc_id]
            pieces_by_doc[doc_id][piece_index], end = (
                token_ids[offset : offset + length],
                offset + length,
            )
        assert end == len(token_ids) <= 128
    tokenizer = Tokenizer.from_file(path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    for doc_id, token_ids in enumerate(expected):
        assert pieces_by_doc[doc_id] == dict(
            enumerate(
                token_ids[start : start + 128]
                for start in range(0, len(token_ids), 128)
            )
        )
    assert len(sequences) <= sum(map(len, expected)) / 128 + 5


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs = documents(spark, ["a b c"] * 6, [1, 1, 1, None, None, 2]).withColumn(
        "length", lit("mine")
    )
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), capacity=8
    )
    rows = pack(
        pieces.withColumns(
            {name: lit("mine") for name in ("n", "row", "uses", "offset")}
        ),
        8,
    ).collect()
    assert sorted((row.sequence_id, row.offset) for row in rows) == [
        (0, 0),
        (0, 4),
        (1, 0),
        (1, 4),
        (2, 0),
        (2, 4),
    ]
    assert {(row.n, row.row, row.uses) for row in rows} == {("mine",) * 3}


def test_accepts_empty_input_and_rejects_oversized_pieces(spark):
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    assert pack(tokenize_into_pieces(documents(spark, []), path)).collect() == []
    with pytest.raises(ValueError, match="capacity"):
        pack(tokenize_into_pieces(documents(spark, ["a b c"]), path), capacity=2)
