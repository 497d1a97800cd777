"""Encode and decode with a SentencePiece model, using a Viterbi search that reuses work across common prefixes.

The distinct words of a batch, including their boundary markers, are sorted, giving a depth-first traversal of their
trie. Forward scores do not depend on later characters, so each word reuses those of the prefix it shares with the
previous word.

For a unigram model, the best path has the highest total score. A BPE model's scores are only merge ranks, so a
transition is allowed if running BPE on two adjacent pieces' combined text yields those same two pieces. Exactly one
path satisfies this condition, and it is the BPE segmentation (Berglund and van der Merwe, 2023).
"""

import math
import operator
import re
import struct
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from starshelf.llm.batches import (
    Kernel,
    to_list_array,
    to_utf8_bytes,
    with_computed_columns,
)

WORD_BOUNDARY_MARKER = "▁"

_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 64
# SentencePiece's score penalty and decoded text for an out-of-vocabulary character.
_UNKNOWN_PENALTY, _UNKNOWN_TEXT = 10.0, " ⁇ "


def encode(
    docs: DataFrame, model_path: str, text_column: str = "text", verify: bool = False
) -> DataFrame:
    """Add token ``ids`` matching the ``sentencepiece`` library's, without BOS or EOS. Null and '' yield no tokens.

    With ``verify``, the ids are decoded in the same pass, and ``round_trip`` indicates whether the text matches.
    The model's user-defined symbols get no special handling.
    """
    broadcast_model = _broadcast_model(docs, model_path)

    def create_kernel() -> Kernel:
        model = SentencePieceProcessor(model_proto=broadcast_model.value)
        encoder, decoder = Encoder(model), Decoder(model)

        def encode_batch(column: pa.Array) -> list:
            texts = [text.decode(errors="replace") for text in column.to_pylist()]
            ids = encoder.encode(texts)
            return (
                [ids, list(map(operator.eq, decoder.decode(ids), texts))]
                if verify
                else [ids]
            )

        return encode_batch

    return with_computed_columns(
        docs,
        [to_utf8_bytes(text_column)],
        "ids array<int>" + ", round_trip boolean" * verify,
        create_kernel,
    )


def decode(encoded: DataFrame, model_path: str, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the normalized text for the ids. A word boundary marker in the original decodes to a space.

    A null list decodes to null. Control ids, null ids and out-of-range ids are skipped.
    """
    broadcast_model = _broadcast_model(encoded, model_path)

    def create_kernel() -> Kernel:
        decoder = Decoder(SentencePieceProcessor(model_proto=broadcast_model.value))
        return lambda ids: [decoder.decode(ids)]

    return with_computed_columns(
        encoded, [col(ids_column)], "decoded string", create_kernel
    )


class Lattice:
    """Finds the best segmentation of each word. Set ``merges`` if the scores are BPE merge ranks."""

    def __init__(self, scores: Mapping[str, float], merges: bool):
        self._scores, self._merges = scores, merges
        self._unknown = min(scores.values()) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:length] for piece in scores for length in range(len(piece))
        }
        self._endings, self._histories = _MemoCache(self._pieces_ending), _MemoCache(
            self._merge_history
        )
        self._may_follow = _MemoCache(self._stay_apart)

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Yield ``(word, pieces)`` for each word, in sorted order."""
        forward, prev_word = [(0.0, "", "")], ""
        for word in sorted(words):
            prefix_length = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                prefix_length += 1
            del forward[prefix_length + 1 :]
            self.descend(forward, word[prefix_length:])
            pieces, end, prev_word = [], len(word), word
            while end:
                pieces.append(piece := forward[end][1])
                end -= len(piece)
            yield word, pieces[::-1]

    def descend(self, forward: list[tuple[float, str, str]], characters: str) -> None:
        """Extend the current trie path, appending one Viterbi state to ``forward`` per character.

        Each state holds the best score for the text so far, the last piece on that path, and the text's longest
        suffix that is a proper prefix of a piece.
        """
        endings = self._endings
        may_follow = self._may_follow
        piece_prefix = forward[-1][2]
        for character in characters:
            piece_prefix, candidates = endings[piece_prefix + character]
            best_score, best_piece = -math.inf, character
            for piece, length, piece_score in candidates:
                score, prev_piece, _ = forward[-length]
                if self._merges:
                    if may_follow[prev_piece, piece]:
                        best_score = score + piece_score
                        best_piece = piece
                        break
                elif score + piece_score > best_score:
                    best_score = score + piece_score
                    best_piece = piece
            forward.append((best_score, best_piece, piece_prefix))

    def _pieces_ending(self, text: str) -> tuple[str, list[tuple[str, int, float]]]:
        """Return the longest suffix that is a piece prefix, and all suffixes that are pieces or single characters."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]
        piece_prefix = next(suffix for suffix in suffixes if suffix in self._beginnings)
        return piece_prefix, [
            (piece, len(piece), self._scores.get(piece, self._unknown))
            for piece in pieces
        ]

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on a piece and return the next merge score, first symbol and last symbol at each step."""
        symbols, history = list(piece), []
        while True:
            merge_scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            history.append(
                (
                    best_score := max(merge_scores, default=-math.inf),
                    symbols[0],
                    symbols[-1],
                )
            )
            if best_score == -math.inf:
                return history
            merge_index = merge_scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE (best merge first, leftmost on ties) builds both pieces without merging across them."""
        prev_piece, piece = pair
        right_history = self._histories[piece]
        if right_history[-1][1] != piece or not prev_piece:
            return right_history[-1][1] == piece
        left_history = self._histories[prev_piece]
        i = 0
        j = 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)


class _MemoCache(dict):
    """Memoizes a function, clearing all entries when the cache is full."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function = function

    def __missing__(self, key):
        if len(self) >= _CACHE_SIZE:
            self.clear()
        value = self[key] = self._function(key)
        return value


class Encoder:
    """Encodes texts to token ids, caching recent words. ``sentencepiece`` only reads the model and normalizes text."""

    def __init__(self, model: SentencePieceProcessor):
        self._normalize = model.normalize
        self._unknown_id = _serialize_id(model.unk_id())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        vocab = {
            model.id_to_piece(i): i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        }
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in vocab
        ):
            raise ValueError("models whose pieces span words are not supported")
        scores = {piece: model.get_score(i) for piece, i in vocab.items()}
        # BPE merge ranks are integers, whereas unigram log-probabilities are not.
        self._lattice = Lattice(
            scores, merges=all(score.is_integer() for score in scores.values())
        )
        self._piece_ids = {piece: _serialize_id(i) for piece, i in vocab.items()}
        self._byte_ids = [
            _serialize_id(i) for i in range(len(model)) if model.is_byte(i)
        ]
        # Also split on newlines if only byte fallback can encode them, which yields far fewer distinct words.
        delimiter = (
            "\n" if self._byte_ids and not any("\n" in piece for piece in vocab) else ""
        )
        self._words = re.compile(
            f"{WORD_BOUNDARY_MARKER}*+[^{WORD_BOUNDARY_MARKER}{delimiter}]++|{WORD_BOUNDARY_MARKER}++|\n"
        ).findall
        self._word_ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return a list of token ids for each text."""
        if len(self._word_ids) >= _CACHE_SIZE:
            self._word_ids.clear()
        documents = [self._words(self._normalize(text)) for text in texts]
        uncached_words = set(chain.from_iterable(documents)).difference(self._word_ids)
        self._word_ids.update(
            (word, self._ids(pieces))
            for word, pieces in self._lattice.segment(uncached_words)
        )
        encoded = [
            b"".join(map(self._word_ids.__getitem__, words)) for words in documents
        ]
        for word in uncached_words:
            if len(word) > _MAX_CACHED_WORD_LENGTH:
                del self._word_ids[word]
        return to_list_array(
            np.frombuffer(b"".join(encoded), "<i4"), [len(ids) // 4 for ids in encoded]
        )

    def _ids(self, pieces: list[str]) -> bytes:
        try:
            return b"".join(map(self._piece_ids.__getitem__, pieces))
        except KeyError:
            return self._ids_with_unknowns(pieces)

    def _ids_with_unknowns(self, pieces: list[str]) -> bytes:
        ids = []
        for piece in pieces:
            if piece in self._piece_ids:
                ids.append(self._piece_ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return b"".join(ids)


class Decoder:
    """Decodes token ids to texts with a vectorized lookup of each id's bytes."""

    def __init__(self, model: SentencePieceProcessor):
        def get_surface_bytes(i: int) -> bytes:
            if model.is_byte(i):
                return bytes([int(model.id_to_piece(i)[1:-1], 16)])
            if model.is_unknown(i):
                return _UNKNOWN_TEXT.encode()
            return (
                b""
                if model.is_control(i)
                else model.id_to_piece(i).replace(WORD_BOUNDARY_MARKER, " ").encode()
            )

        self._surfaces = pa.array(
            [*map(get_surface_bytes, range(len(model))), b""], pa.binary()
        )
        self._added_space = (
            b" " if model.normalize("a").startswith(WORD_BOUNDARY_MARKER) else b""
        )

    def decode(self, id_lists: pa.ListArray) -> list[str | None]:
        """Return the decoded text for each list of token ids."""
        empty_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        )
        joined = pc.binary_join(
            to_list_array(surfaces, id_lists.value_lengths().fill_null(0).to_numpy()),
            b"",
        )
        return [
            (
                text.removeprefix(self._added_space).decode(errors="replace")
                if is_valid
                else None
            )
            for text, is_valid in zip(
                joined.to_pylist(), id_lists.is_valid().to_pylist()
            )
        ]


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


def _serialize_id(piece_id: int) -> bytes:
    return struct.pack("<i", piece_id)
