"""SentencePiece vocabulary loading and batched Viterbi segmentation of words."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

from sentencepiece import SentencePieceProcessor

# Represents a space, and therefore marks the start of a word.
WORD_BOUNDARY_MARKER = "▁"

# In a unigram model, an unknown character scores this much below the least likely piece.
_UNKNOWN_PENALTY = 10.0
_MAX_MEMO_ENTRIES = 200_000


class MemoCache(dict):
    """A dict that computes and caches missing values, and is cleared when it reaches the size limit."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= _MAX_MEMO_ENTRIES:
            self.clear()
        self[key] = value = self._compute(key)
        return value


class PieceModel:
    """Vocabulary of a serialised unigram or BPE model. The library handles loading and normalising, not segmenting."""

    def __init__(self, serialized: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=serialized)
        self.pieces = processor.id_to_piece(list(range(len(processor))))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self.ids = {
            piece: n
            for n, piece in enumerate(self.pieces)
            if not any(check(n) for check in special_checks)
        }
        self.scores = {piece: processor.get_score(n) for piece, n in self.ids.items()}
        self.byte_ids = {
            int(piece[1:-1], 16): n
            for n, piece in enumerate(self.pieces)
            if processor.is_byte(n)
        }
        self.is_bpe = _model_type(serialized) == _BPE
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.ids
        ):
            raise ValueError("the model has pieces that span several words")


class PrefixViterbi:
    """Finds the best path through each word's piece lattice, computing shared prefixes only once.

    In a unigram model, an edge's weight is its piece's log probability. A BPE model has merge ranks instead, but a
    piece sequence is the BPE encoding if and only if every adjacent pair re-encodes to itself (Berglund and van der
    Merwe 2023). A BPE edge therefore has weight 0 after a compatible piece and negative infinity otherwise.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in model.ids for end in range(len(piece) + 1)
        }
        self._steps, self._ids = MemoCache(self._step), MemoCache(self._ids_of)
        self._weights = MemoCache(
            self._merge_weight if model.is_bpe else self._unigram_weight
        )

    def encode_sorted(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids of each word. Sorted input amounts to a depth-first traversal of the words' trie.

        `path` holds one node per character, starting from the root: the prefix's best score, the last piece on its
        best path, and its longest suffix that is a prefix of some piece.
        """
        transitions, weights = self._steps, self._weights
        # In a BPE model only one edge into a node is valid, so the search can stop once it is found.
        early_stop_score = 0.0 if self._model.is_bpe else math.inf
        path, prev_word = [(0.0, "", "")], ""
        for word in words:
            common_prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                common_prefix_len += 1
            del path[common_prefix_len + 1 :]
            suffix = path[-1][2]
            for char in word[common_prefix_len:]:
                suffix, edges = transitions[suffix + char]
                best_score = -math.inf
                for offset, piece in edges:
                    score, prev_piece, _ = path[offset]
                    score += weights[prev_piece, piece]
                    if score > best_score:
                        best_score, best_piece = score, piece
                        if best_score >= early_stop_score:
                            break
                path.append((best_score, best_piece, suffix))
            prev_word = word
            yield self._trace_back(path)

    def _trace_back(self, path: list[tuple[float, str, str]]) -> list[int]:
        ids, pos = [], len(path) - 1
        while pos:
            piece = path[pos][1]
            ids += self._ids[piece]
            pos -= len(piece)
        return ids[::-1]

    def _ids_of(self, piece: str) -> list[int]:
        """Return the ids of a piece or unknown character in reverse order."""
        model = self._model
        if piece in model.ids or not model.byte_ids:
            return [model.ids.get(piece, model.library.unk_id())]
        return [model.byte_ids[byte] for byte in reversed(piece.encode())]

    def _step(self, text: str) -> tuple[str, list[tuple[int, str]]]:
        """Return the longest suffix of `text` that could start a piece, and the edges ending there, longest first."""
        if text not in self._beginnings and len(text) > 1:
            return self._steps[text[1:]]
        edges = [
            (offset, text[offset:])
            for offset in range(-len(text), 0)
            if offset == -1 or text[offset:] in self._model.ids
        ]
        return text, edges

    def _unigram_weight(self, pair: tuple[str, str]) -> float:
        return self._model.scores.get(pair[1], self._unknown_score)

    def _merge_weight(self, pair: tuple[str, str]) -> float:
        """Return 0 if BPE merges (best score first, leftmost on ties) reproduce this pair of pieces, else -inf."""
        symbols = list("".join(pair))
        scores = self._model.scores
        while merges := [
            (-scores[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            _, pos = min(merges)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return 0.0 if symbols == [piece for piece in pair if piece] else -math.inf


# Protobuf field numbers and enum values of the SentencePiece model format, which its Python library does not expose.
_PIECE, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_TRAINER, _MODEL_TYPE, _UNIGRAM, _BPE = 2, 3, 1, 2


def _model_type(serialized: bytes) -> int:
    model_type = _UNIGRAM
    for field_number, value in _fields(serialized):
        if (
            field_number == _PIECE
            and dict(_fields(value)).get(_PIECE_TYPE) == _USER_DEFINED
        ):
            raise ValueError("models with user-defined pieces are not supported")
        if field_number == _TRAINER:
            model_type = dict(_fields(value)).get(_MODEL_TYPE, model_type)
    if model_type not in (_UNIGRAM, _BPE):
        raise ValueError("only unigram and BPE models are supported")
    return model_type


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        byte, offset = message[offset], offset + 1
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
