"""Tokenize documents and split the token ids into pieces that each fit in one sequence."""

import re
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from starshelf.llm.batches import (
    iter_text_chunks,
    iter_batch_chunks,
    limit_arrow_batch_size,
    to_utf8_bytes,
)

SEQUENCE_CAPACITY = 4096
EOS_TOKEN_ID = 1
# Token ids are stored as little-endian uint32, readable with ``numpy.frombuffer``.
TOKEN_ID_BYTES = 4

_PIECE_SCHEMA = pa.schema(
    {
        "id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
)
_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 64
_LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LATIN_LETTERS}]+)([.,;:!?]*)")
_PROBE_TEXT = (
    "The plain words, twice:  the plain words!\nÉté\tstraße... it's 12 (MiXed) 中文?"
)


def tokenize_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = SEQUENCE_CAPACITY,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return one row per piece: document ``id``, zero-based ``piece``, ``start``, ``length`` and binary ``ids``.

    Each text is encoded with the given ``tokenizers`` file, without special tokens, and ``eos_token_id`` is
    appended. Null or empty text yields only the EOS token. Only documents longer than ``capacity`` are split, into
    full pieces and a remainder. All rows are processed, including duplicates and rows with a null id.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    broadcast_tokenizer_json = docs_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    piece_bytes = capacity * TOKEN_ID_BYTES

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_text_encoder(Tokenizer.from_str(broadcast_tokenizer_json.value))
        for chunk in (chunk for batch in batches for chunk in iter_batch_chunks(batch)):
            pieces = []
            for doc_id, text in zip(chunk["id"].to_pylist(), chunk["text"].to_pylist()):
                encoded = encode(text) + _serialize_ids([eos_token_id])
                for piece_index, byte_offset in enumerate(
                    range(0, len(encoded), piece_bytes)
                ):
                    ids = encoded[byte_offset : byte_offset + piece_bytes]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            piece_index * capacity,
                            len(ids) // TOKEN_ID_BYTES,
                            ids,
                        )
                    )
            yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)

    texts_df = docs_df.select(
        col(id_column).cast("bigint").alias("id"),
        to_utf8_bytes(text_column).alias("text"),
    )
    return texts_df.mapInArrow(tokenize_batches, from_arrow_schema(_PIECE_SCHEMA))


def build_text_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    """Build an encoder from UTF-8 text to serialized token ids, cached per word if the tokenizer ignores whitespace."""
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_text(text: bytes) -> bytes:
        return _serialize_ids(
            tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return encode_full_text
    get_word_ids = _WordTokenCache(tokenizer, encode_full_text).__getitem__

    def encode_by_word(text: bytes) -> bytes:
        return b"".join(
            [
                b"".join(map(get_word_ids, chunk.split()))
                for chunk in iter_text_chunks(text)
            ]
        )

    return (
        encode_by_word
        if encode_by_word(_PROBE_TEXT.encode())
        == encode_full_text(_PROBE_TEXT.encode())
        else encode_full_text
    )


class _WordTokenCache(dict):
    """Cache of serialized token ids by word. Plain Latin words go directly to the model, which is four times as fast."""

    def __init__(
        self, tokenizer: Tokenizer, fallback_encoder: Callable[[bytes], bytes]
    ):
        super().__init__()
        self._whole = fallback_encoder
        self._tokenize = tokenizer.model.tokenize
        self._spelling = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(letter)
            )[0][0]
            for letter in re.findall(
                f"[{_LATIN_LETTERS}]", bytes(range(256)).decode("latin-1")
            )
        }

    def __missing__(self, word: bytes) -> bytes:
        match = _PLAIN_WORD_PATTERN.fullmatch(word.decode(errors="replace"))
        if not match:
            ids = self._whole(word)
        elif n_punctuation := len(match[2]):
            ids = self[word[:-n_punctuation]] + self[word[-n_punctuation:]]
        else:
            ids = _serialize_ids(
                [
                    token.id
                    for token in self._tokenize(match[1].translate(self._spelling))
                ]
            )
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _serialize_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
