"""Tests for the named corpus queries, comparing their digests with reference implementations on sample data."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starshelf.llm import queries
from starshelf.llm.__main__ import main
from starshelf.llm.tables import PACKING_TOKENIZER, resolve_tokenizer_path
from starshelf.sources.tables import table_path
from tests.llm.corpus import collect_by_id, min_node_by_component
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_suffix_dedup import brute_force_dedup


@pytest.fixture(scope="module")
def data_dir(data_folders):
    return data_folders["sf0.01"]


@pytest.fixture(scope="module")
def texts(data_dir):
    table = pq.read_table(table_path(data_dir, "documents"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_suffix_dedup(spark, data_dir, texts):
    rows = collect_by_id(queries.suffix_dedup(spark, data_dir))
    assert rows.keys() == texts.keys()
    for doc_id, (deduped, n_spans) in brute_force_dedup(texts, 100).items():
        n_bytes = len(texts[doc_id].encode())
        assert rows[doc_id] == (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            n_spans,
            hashlib.sha256(deduped).hexdigest(),
        )


def test_simhash_dedup(spark, data_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    component_ids = min_node_by_component(
        texts, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    expected = {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in texts
    }
    assert collect_by_id(queries.simhash_dedup(spark, data_dir)) == expected


def test_best_fit_packing(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4"
        )
        chunks = np.split(token_ids, range(4096, len(token_ids), 4096))
        expected += [
            (doc_id, n, n * 4096, len(chunk), zlib.crc32(chunk))
            for n, chunk in enumerate(chunks)
        ]
    rows = queries.best_fit_packing(spark, data_dir).orderBy("offset").collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)

    sequence_lengths = Counter()
    for row in rows:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) <= 4096
        and len(sequence_lengths) <= sequence_lengths.total() / 4096 + 2
    )


def test_cli_writes_query_result(spark, data_dir, tmp_path):
    main(["page_texts", data_dir, str(tmp_path / "texts")])
    assert pq.read_table(tmp_path / "texts").shape == (250, 3)
