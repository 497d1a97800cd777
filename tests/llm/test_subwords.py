"""Tests that shared-prefix encoding matches SentencePiece token IDs and that decoding round-trips the text."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from starshelf.llm.queries import sentencepiece_round_trip
from starshelf.llm.subwords import Decoder, Encoder, Lattice, decode, encode
from starshelf.llm.tables import SENTENCEPIECE_MODEL, load, resolve_tokenizer_path
from starshelf.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

# Synthetic unigram vocabulary.
LOG_PROBABILITIES = {
    "a": -2.1,
    "b": -2.3,
    "ab": -3.0,
    "ba": -4.9,
    "aab": -4.2,
    "bab": -3.3,
    "abab": -6.4,
}


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )


@pytest.fixture(scope="module")
def coders(library):
    return Encoder(library), Decoder(library)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text() | st.text("the singer▁ \n\t=-.é", max_size=60), max_size=5))
def test_encoding_matches_sentencepiece_and_round_trips(library, coders, texts):
    encoder, decoder = coders
    token_ids = encoder.encode(texts)
    assert token_ids.to_pylist() == [library.encode(text) for text in texts]
    assert decoder.decode(token_ids) == [text.replace("▁", " ") for text in texts]


@given(st.sets(st.text("ab", min_size=1, max_size=9)))
def test_unigram_segmentation_maximizes_log_probability(words):
    def best_score(word):
        prefixes = filter(word.startswith, LOG_PROBABILITIES)
        return max(
            (
                LOG_PROBABILITIES[piece] + best_score(word[len(piece) :])
                for piece in prefixes
            ),
            default=0.0,
        )

    for word, pieces in Lattice(LOG_PROBABILITIES, merges=False).segment(words):
        assert "".join(pieces) == word
        assert sum(map(LOG_PROBABILITIES.get, pieces)) == pytest.approx(
            best_score(word)
        )


def test_scores_each_trie_node_once(monkeypatch):
    lattice = Lattice(LOG_PROBABILITIES, merges=False)
    scored = []
    descend = lattice.descend
    monkeypatch.setattr(
        lattice,
        "descend",
        lambda path, suffix: scored.append(suffix) or descend(path, suffix),
    )
    list(lattice.segment(["abba", "b", "abab", "ab"]))
    assert scored == ["ab", "ab", "ba", "b"]


def test_sample_document_token_ids_match_sentencepiece(spark, data_folders, library):
    rows = collect_by_id(sentencepiece_round_trip(spark, data_folders["sf0.01"]))
    docs = collect_by_id(load(spark, data_folders["sf0.01"], "documents"))
    assert {key: row.ids for key, row in rows.items()} == {
        key: library.encode(row.text) for key, row in docs.items()
    }
    assert all(row.round_trip for row in rows.values())


def test_round_trips_edge_case_and_long_texts_with_column_collisions(spark, library):
    rng = random.Random(0)
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    texts = EDGE_CASE_TEXTS * 2 + [
        generate_text(rng, 200_000),
        generate_text(rng, 20_000).replace(" ", ""),
        " " * 1001,
    ]
    docs = documents(spark, texts, [None] * len(texts)).withColumns(
        {"ids": lit("old"), "decoded": lit(0)}
    )
    rows = decode(encode(docs, model_path), model_path).collect()
    assert len(rows) == len(texts)
    assert all(
        (row.ids, row.decoded) == (library.encode(row.text or ""), row.text or "")
        for row in rows
    )
    assert decode(encode(docs.limit(0), model_path), model_path).collect() == []


def test_decode_skips_control_and_invalid_token_ids(spark, library):
    rows = [(None,), ([],), ([1, -5, None, *library.encode("a b"), 10**9, 2],)]
    decoded = decode(
        create_local_df(spark, rows, "ids array<int>"),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL),
    )
    assert [row.decoded for row in decoded.collect()] == [None, "", "a b"]
