"""Weighted MinHash document fingerprints using improved consistent weighted sampling (Ioffe, 2010).

Texts are lowercased and split on ASCII whitespace, and terms are weighted by frequency. Two fingerprints match on
each sample with probability equal to the texts' weighted Jaccard similarity: the sum of the per-term minimum
weights divided by the sum of the per-term maximum weights.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    make_valid_utf8,
    sequence,
    substring,
)

from starshelf.llm.batches import splitmix64_hash, with_computed_columns

N_SAMPLES = 64

_DIGITS_PER_SAMPLE = 8
_HALF = np.uint64(32)
_LOWER_HALF = np.uint64(2**32 - 1)


def with_fingerprints(
    docs: DataFrame, n_samples: int = N_SAMPLES, **text_columns: str
) -> DataFrame:
    """Add a fingerprint of eight hex digits per sample for each ``output_name=text_column``, without a shuffle.

    A fingerprint depends only on its text. Null, empty and whitespace-only texts get an all-zero fingerprint, so
    they match only each other.
    """

    def compute_fingerprints(*columns: pa.Array) -> list[list[str]]:
        texts = pa.concat_arrays(columns).dictionary_encode()
        signatures = compute_minhash_signatures(texts.dictionary, n_samples).astype(
            ">u4"
        )[texts.indices.to_numpy()]
        return [
            [row.tobytes().hex() for row in rows]
            for rows in np.split(signatures, len(columns))
        ]

    inputs = [
        make_valid_utf8(coalesce(column, lit(""))) for column in text_columns.values()
    ]
    return with_computed_columns(
        docs,
        inputs,
        ", ".join(f"`{name}` string" for name in text_columns),
        lambda: compute_fingerprints,
    )


def estimate_similarity(
    left: Column, right: Column, n_samples: int = N_SAMPLES
) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""

    def sample_matches(index: Column) -> Column:
        start = index * _DIGITS_PER_SAMPLE + 1
        return substring(left, start, _DIGITS_PER_SAMPLE) == substring(
            right, start, _DIGITS_PER_SAMPLE
        )

    # Cast to binary for constant-time indexing; character offsets require a scan from the start of the string.
    left, right = left.cast("binary"), right.cast("binary")
    sample_indices = sequence(lit(0), lit(n_samples - 1))
    return (
        aggregate(
            sample_indices,
            lit(0),
            lambda acc, index: acc + sample_matches(index).cast("int"),
        )
        / n_samples
    )


def compute_minhash_signatures(
    texts: pa.Array, n_samples: int = N_SAMPLES
) -> np.ndarray:
    """Return one signature row per text. Each sample is the 32-bit hash of the weighted term with the minimum draw."""
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(texts)))
    is_nonempty = pc.not_equal(tokens.flatten(), "")
    doc_indices = pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy()
    terms = tokens.flatten().filter(is_nonempty).dictionary_encode()
    doc_term_keys, weights = np.unique(
        doc_indices << 32 | terms.indices.to_numpy(), return_counts=True
    )
    # Draws depend only on the term and its weight, so compute them once per distinct (term, weight) pair.
    term_weight_keys, inverse = np.unique(
        doc_term_keys << 32 | weights, return_inverse=True
    )
    term_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, terms.dictionary.to_numpy(False)), np.uint64
    )
    repeated_indices = np.flatnonzero(term_weight_keys & 0xFFFFFFFF > 1)
    hashes = term_hashes[term_weight_keys >> 32]
    log_weights = np.log(term_weight_keys[repeated_indices] & 0xFFFFFFFF)

    signatures = np.zeros((len(texts), n_samples), np.uint32)
    nonempty_docs, doc_offsets = np.unique(doc_term_keys >> 32, return_index=True)
    for sample_index, salt in enumerate(
        splitmix64_hash(np.arange(1, n_samples + 1, dtype=np.uint64))
    ):
        draws = _draw_weighted_samples(
            hashes ^ salt, repeated_indices, log_weights
        ).take(inverse, mode="clip")
        signatures[nonempty_docs, sample_index] = np.minimum.reduceat(
            draws, doc_offsets
        ).astype(np.uint32)
    return signatures


def _draw_weighted_samples(
    seeds: np.ndarray, repeated_indices: np.ndarray, log_weights: np.ndarray
) -> np.ndarray:
    """Pack each term's draw into the upper 32 bits, and a hash of the term and its quantized weight into the lower 32.

    The algorithm needs two Gamma(2, 1) variates and a uniform one. Two exponential variates give one of each: their
    sum, and the first divided by that sum. With this construction, the draw for a term of weight 1 is just the first
    exponential variate. Only the terms at ``repeated_indices``, whose ``log_weights`` are given, need the rest.
    """
    hashes = splitmix64_hash(seeds)
    draws = _sample_exponential(hashes >> _HALF)
    sample_hashes = seeds.copy()

    extra_bits = splitmix64_hash(hashes[repeated_indices])
    base_draws = draws[repeated_indices]
    scale = base_draws + _sample_exponential(extra_bits >> _HALF)
    offset = _sample_exponential(extra_bits & _LOWER_HALF)
    step_size = np.log(scale / base_draws) + offset
    step_index = np.floor((log_weights + offset) / step_size)
    draws[repeated_indices] = base_draws * np.exp(-step_index * step_size)
    sample_hashes[repeated_indices] += step_index.astype(np.int64).view(
        np.uint64
    ) * np.uint64(0x9E3779B9)
    # Positive floats keep their sort order when reinterpreted as unsigned integers.
    return draws.view(np.uint64) & ~_LOWER_HALF | sample_hashes & _LOWER_HALF


def _sample_exponential(bits: np.ndarray) -> np.ndarray:
    """Convert uniform 32-bit integers to strictly positive exponential variates."""
    return -np.log((bits.view(np.int64) + 0.5) * 2.0**-32)
