"""Corpus-scale SentencePiece encoding and decoding that produces the same ids as the SentencePiece library.

Pieces never cross a word boundary marker, so each task segments every distinct word in a chunk once, using
shared-prefix Viterbi, and reassembles the texts from the results. No shuffle is required.
"""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, is_valid_utf8, lit, make_valid_utf8

from panelcast.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel, PrefixViterbi
from panelcast.llm.support.arrays import lengths_to_bounds, sorted_distinct
from panelcast.llm.support.documents import expand_struct
from panelcast.llm.support.text import (
    TokenizedBatch,
    chunk_slices,
    chunked_udf,
    from_flat_bytes,
    to_struct_array,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# Larger chunks encode more efficiently: a smaller share of their words is distinct, and more prefixes are shared.
_ENCODE_BYTES = 2 << 20

# `surrogateescape` decodes each invalid UTF-8 byte to one of these surrogates; map them to the replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class SentencePieceTokenizer:
    """Column functions for a unigram or BPE model. The model is serialised with each task.

    Raises `ValueError` if the model has user-defined pieces or pieces that span multiple words.
    """

    def __init__(self, serialized: bytes):
        self._serialized = serialized
        self._model = PieceModel(serialized)

    def __reduce__(self):
        return type(self), (self._serialized,)

    @classmethod
    def load(cls, path: str | Path | None = None) -> SentencePieceTokenizer:
        """Load a model file, defaulting to `DEFAULT_MODEL` in the directory set by `TOKENIZER_DIR`."""
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise FileNotFoundError(
                f"give the model's path, or set TOKENIZER_DIR to the folder with {DEFAULT_MODEL}"
            )
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as piece ids, replacing invalid UTF-8 first. Null stays null; empty text gives an empty array."""
        return chunked_udf(self._encode, "array<int>", _ENCODE_BYTES)(
            make_valid_utf8(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode piece ids to text. Null stays null, control pieces are skipped and invalid ids decode as unknown.

        For a model with byte fallback and no normalisation this is the inverse of `encode`, except that
        `WORD_BOUNDARY_MARKER` becomes a space.
        """
        return chunked_udf(self._decode, "string")(ids)

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Add `n_tokens`, `token_ids` and `round_trip`, which is true if the ids decode to exactly the input text.

        Null text is treated as empty and has no tokens.
        """
        result_schema = "n_tokens long, token_ids array<int>, round_trip boolean"
        text = make_valid_utf8(coalesce("text", lit("")))
        tokenized = expand_struct(
            docs, chunked_udf(self._tokenize, result_schema, _ENCODE_BYTES)(text)
        )
        return tokenized.withColumn(
            "round_trip", col("round_trip") & ~is_valid_utf8("text").eqNullSafe(False)
        )

    def _tokenize(self, texts: pa.Array) -> pa.StructArray:
        ids = self._encode(texts)
        round_trip = pa.concat_arrays(
            [
                pc.equal(self._decode(ids[rows]), texts[rows])
                for rows in chunk_slices(texts)
            ]
        )
        return to_struct_array(
            n_tokens=ids.value_lengths().cast(pa.int64()),
            token_ids=ids,
            round_trip=round_trip,
        )

    @cached_property
    def _search(self) -> PrefixViterbi:
        return PrefixViterbi(self._model)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        words = self._marked_words(texts)
        dict_encoded = words.values.dictionary_encode()
        order = pc.sort_indices(dict_encoded.dictionary).to_numpy()
        distinct_words = (
            dict_encoded.dictionary.view(pa.large_string())
            .take(order)
            .to_numpy(zero_copy_only=False)
        )
        ids_per_word = pa.array(
            self._search.encode_sorted(distinct_words), pa.list_(pa.int32())
        )
        ids_per_word = ids_per_word.take(
            np.argsort(order)[dict_encoded.indices.to_numpy()]
        )
        ids = ids_per_word.flatten().to_numpy()
        bounds = ids_per_word.offsets.to_numpy()[words.bounds]
        if not self._model.byte_ids:
            ids, bounds = _merge_unknown_runs(ids, bounds, self._model.library.unk_id())
        return pa.ListArray.from_arrays(bounds, ids, mask=texts.is_null())

    def _marked_words(self, texts: pa.Array) -> TokenizedBatch:
        """Normalise the texts and split them before each run of word boundary markers."""
        normalized = [
            self._model.library.normalize(text.as_py() or "").encode() for text in texts
        ]
        data = b"".join(normalized)
        bounds = lengths_to_bounds([len(text) for text in normalized])
        marker = WORD_BOUNDARY_MARKER.encode()
        byte_values = np.frombuffer(data, np.uint8)
        marker_starts = np.flatnonzero(byte_values == marker[0])
        marker_starts = marker_starts[
            (byte_values[marker_starts + 1] == marker[1])
            & (byte_values[marker_starts + 2] == marker[2])
        ]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[
            marker_starts[
                np.diff(marker_starts, prepend=-2 * len(marker)) != len(marker)
            ]
        ] = is_split[bounds] = True
        split_points = np.flatnonzero(is_split)
        return TokenizedBatch(
            from_flat_bytes(data, np.diff(split_points)),
            np.searchsorted(split_points, bounds),
        )

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        """Decoded bytes by id: all mid-text forms, then all start-of-text forms, which may omit the boundary marker."""
        model, library = self._model, self._model.library
        initial_forms = [
            library.decode([piece_id]).encode() for piece_id in range(len(library))
        ]
        for byte, piece_id in model.byte_ids.items():
            initial_forms[piece_id] = bytes([byte])
        inner_forms = [
            (
                piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
                if piece in model.ids
                else initial_form
            )
            for piece, initial_form in zip(model.pieces, initial_forms)
        ]
        return pa.array(inner_forms + initial_forms, pa.binary())

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        n_pieces = len(self._model.pieces)
        bounds = lengths_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < n_pieces), ids, self._model.library.unk_id())
        is_empty = (pc.binary_length(self._surfaces).to_numpy() == 0)[ids]
        non_empty_idx = np.append(np.flatnonzero(~is_empty), len(ids))
        first_idx = non_empty_idx[np.searchsorted(non_empty_idx, bounds[:-1])]
        ids[first_idx[first_idx < bounds[1:]]] += n_pieces
        # Split at control pieces so that the bytes on either side are not decoded as a single character.
        split_points = sorted_distinct(
            np.concatenate([bounds, np.flatnonzero(is_empty)])
        )
        byte_runs = pc.binary_join(
            pa.ListArray.from_arrays(split_points, self._surfaces.take(ids)), b""
        ).to_pylist()
        parts = pa.array(map(_decode_utf8, byte_runs), pa.string())
        return pc.binary_join(
            pa.ListArray.from_arrays(
                np.searchsorted(split_points, bounds), parts, mask=id_lists.is_null()
            ),
            "",
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _merge_unknown_runs(
    ids: np.ndarray, bounds: np.ndarray, unk_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive unknown ids within each text into a single id."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unk_id) | (ids[:-1] != unk_id)
    keep_mask[bounds] = True
    return ids[keep_mask[:-1]], lengths_to_bounds(keep_mask[:-1])[bounds]
