"""Compression-based language identification: a text compresses best with the dictionary of its own language.

Each language's dictionary is plain sample text, which zstandard uses as a raw content dictionary. Both samples
and input texts are normalized first: they are lowercased, and non-letter ASCII characters become spaces.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from statistics import median

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    substring,
    xxhash64,
)

from starshelf.llm.batches import Kernel, to_utf8_bytes, with_computed_columns

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 512
EXCERPT_BYTES = 256
MIN_MARGIN = 0.01
# Limits the data that is collected and broadcast. Allows 512 languages at the default sample size.
MAX_MODEL_BYTES = 64 * 2**20

# Compress in chunks: in a long text, back-references to its own earlier bytes would outperform any dictionary.
_CHUNK_BYTES = 2048
# The fast strategy with a target length leaves literals uncompressed. With entropy coding they would cost
# about as little as matches, and compressed sizes would barely differ between dictionaries.
_PARAMETERS = {"strategy": zstandard.STRATEGY_FAST, "target_length": 1, "min_match": 5}
# zstandard stores a block raw if it compresses poorly, and skips its last bytes. Compressible padding prevents both.
_TAIL = bytes(32)
# Repetitive text compresses well with any dictionary. Below this margin, reclassify on deduplicated words.
_SECOND_LOOK_MARGIN = 0.05
_SIGNS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one compression dictionary of sample text per language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        text_column: str = "text",
        label_column: str = "lang",
        sample_documents: int = SAMPLE_DOCUMENTS,
        excerpt_bytes: int = EXCERPT_BYTES,
    ) -> "LanguageModel":
        """Build each language's dictionary from up to ``sample_documents`` distinct texts, one excerpt per text.

        Texts are hashed into buckets per language, and the lowest hash in each bucket is sampled, so the result
        is independent of duplicates, ids and row order. Rows with a null label or no letters are skipped, as
        are excerpts that resemble another language.
        """
        text = to_utf8_bytes(text_column)
        text_hash = xxhash64(text)
        start = pmod(
            xxhash64(text_hash), greatest(length(text) - excerpt_bytes, lit(1))
        ).cast("int")
        label = col(label_column).cast("string")
        candidates_df = labelled_df.filter(
            label.isNotNull() & col(text_column).rlike(_LETTER.pattern)
        ).select(
            label.alias("label"),
            text_hash.alias("ticket"),
            substring(text, start + 1, excerpt_bytes).alias("excerpt"),
        )
        buckets = candidates_df.groupBy("label", pmod("ticket", lit(sample_documents)))
        max_excerpts = MAX_MODEL_BYTES // excerpt_bytes
        sample = buckets.agg(min_by("excerpt", "ticket").alias("excerpt")).take(
            max_excerpts + 1
        )
        if len(sample) > max_excerpts:
            raise ValueError(
                f"the dictionaries would exceed {MAX_MODEL_BYTES} bytes; draw a smaller sample"
            )
        excerpts_by_label = defaultdict(list)
        for row in sorted(sample):
            excerpts_by_label[row.label].append(_normalize_text(row.excerpt))
        return cls(
            {
                label: b" ".join(excerpts)
                for label, excerpts in _filter_representative_excerpts(
                    excerpts_by_label
                ).items()
            }
        )

    def identify(
        self,
        docs_df: DataFrame,
        text_column: str = "text",
        min_margin: float = MIN_MARGIN,
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``rejected`` columns, based only on each document's full text.

        The score is the margin: the fraction of bytes the best dictionary saves over the runner-up, or over an
        empty dictionary for a single-language model. Texts scoring below ``min_margin`` are rejected but keep
        their prediction. Ties are broken alphabetically by language. If the text is null or has no letters, or
        the model has no languages, the row is labelled ``und`` with score 0 and rejected.
        """
        broadcast_dictionaries = docs_df.sparkSession.sparkContext.broadcast(
            dict(self.dictionaries)
        )

        def build_kernel() -> Kernel:
            compressors = {
                language: _build_compressor(content)
                for language, content in broadcast_dictionaries.value.items()
            }

            def classify_text(text: bytes) -> tuple[str, float, bool]:
                if not compressors or not _has_letter(text):
                    return UNDETERMINED, 0.0, True
                language, margin = _classify_by_compression(
                    normalized := _normalize_text(text), compressors
                )
                if margin < _SECOND_LOOK_MARGIN:
                    language, _ = _classify_by_compression(
                        b" ".join(dict.fromkeys(normalized.split())), compressors
                    )
                return language, margin, margin < min_margin

            def classify_batch(texts: pa.Array) -> tuple:
                return tuple(zip(*map(classify_text, texts.to_pylist())))

            return classify_batch

        return with_computed_columns(
            docs_df,
            [to_utf8_bytes(text_column)],
            "lang_pred string, score double, rejected boolean",
            build_kernel,
        )


def _has_letter(text: bytes) -> bool:
    return (
        text[:1].isalpha() or _LETTER.search(text.decode(errors="ignore")) is not None
    )


def _normalize_text(text: bytes) -> bytes:
    return (
        text.decode(errors="ignore")
        .lower()
        .encode()
        .translate(_SIGNS_TO_SPACES)
        .replace(b"  ", b" ")
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    table_sizes = {"window_log": 20, "hash_log": 16, "chain_log": 6, "search_log": 1}
    parameters = zstandard.ZstdCompressionParameters(**_PARAMETERS, **table_sizes)
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _classify_by_compression(
    text: bytes, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    """Return the language with the smallest compressed size, and its margin over the runner-up."""
    chunks = [
        b" " + text[start : start + _CHUNK_BYTES] + _TAIL
        for start in range(0, len(text) or 1, _CHUNK_BYTES)
    ]

    def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
        return sum(map(len, map(compressor.compress, chunks)))

    (best_size, language), *others = sorted(
        (compressed_size(compressor), name) for name, compressor in compressors.items()
    )
    return language, max(
        0.0,
        1
        - best_size
        / (others[0][0] if others else compressed_size(_build_compressor(b""))),
    )


def _filter_representative_excerpts(
    excerpts_by_label: Mapping[str, list[bytes]],
) -> dict[str, list[bytes]]:
    """Keep excerpts whose two-fold cross-validation margin is at least half the median for their label.

    Misclassified excerpts get a margin of 0. Without this filter, foreign quotations and shared boilerplate would
    contaminate a dictionary with other languages.
    """
    margins = defaultdict(list)
    for fold in (0, 1):
        compressors = {
            label: _build_compressor(b" ".join(excerpts[1 - fold :: 2]))
            for label, excerpts in excerpts_by_label.items()
        }
        for label, excerpts in excerpts_by_label.items():
            for excerpt in excerpts[fold::2]:
                language, margin = _classify_by_compression(excerpt, compressors)
                margins[label].append((margin if language == label else 0.0, excerpt))
    thresholds = {
        label: median(margin for margin, _ in scored) / 2
        for label, scored in margins.items()
    }
    return {
        label: [excerpt for margin, excerpt in scored if margin >= thresholds[label]]
        for label, scored in margins.items()
    }
