"""Encode and decode SentencePiece token ids using the unigram model (Kudo, 2018).

A text's encoding is the sequence of pieces with the highest total log score, found by the Viterbi
algorithm over all matches in a double-array trie. Texts are first split at boundaries no piece can
span, mostly between words, and each distinct segment in a chunk is encoded only once.
"""

import os
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from martlet.llm.batches import (
    iter_chunk_slices,
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    expand_ranges,
    make_struct_array,
)
from martlet.llm.double_array import DoubleArrayTrie

DEFAULT_MODEL = "piece_bpe_32k.model"
WHITESPACE_MARKER = "▁"
FALLBACK_PENALTY = 10.0
TOKENS_PER_BATCH = 1 << 20

# With fewer active segments than this, plain loops are faster than vectorized operations.
MIN_VECTORIZED_SEGMENTS = 12

# This byte never occurs in valid UTF-8.
SEPARATOR = 0xFF


class _Edges(NamedTuple):
    """Lattice edges: piece matches as half-open byte ranges [start, stop)."""

    starts: np.ndarray
    stops: np.ndarray
    ids: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "_Edges":
        return self._make(column[indices] for column in self)


class UnigramTokenizer:
    """A unigram tokenizer over `pieces` and their log `scores`, both indexed by token id.

    A piece is a string, a byte value for byte fallback, or None for a control symbol.
    Texts are not normalised, so decoding restores them exactly.
    """

    def __init__(self, pieces: Sequence[str | int | None], scores: Sequence[float]):
        surfaces = [_decode_piece(piece) for piece in pieces]
        text_ids = {
            surfaces[id_]: id_
            for id_, piece in enumerate(pieces)
            if isinstance(piece, str)
        }
        byte_ids = {
            piece: id_ for id_, piece in enumerate(pieces) if isinstance(piece, int)
        }
        if len(byte_ids) < 256:
            raise ValueError("The vocabulary needs a fallback piece for each byte.")
        self._trie = DoubleArrayTrie(text_ids)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._sizes = np.array([len(surface) for surface in surfaces], np.int32)
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)

        # Apply the fallback penalty once per out-of-vocabulary character, on its first byte.
        self._scores = np.array(scores, np.float64)
        penalty = (
            self._scores[list(text_ids.values())].min(initial=0) - FALLBACK_PENALTY
        )
        self._scores[self._byte_ids] = np.where(
            _is_utf8_start_byte(np.arange(256)), penalty, 0
        )

        # Lookup table of byte pairs (as uint16) that can be adjacent within a piece or character.
        self._joinable = ~_is_utf8_start_byte(np.arange(1 << 16) & 0xFF)
        self._joinable[
            list({a << 8 | b for key in text_ids for a, b in pairwise(key)})
        ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Nulls are preserved, and empty text gives an empty list."""
        data, offsets = flatten_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        # Prepend a space so the first word is tokenized like any other.
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = unflatten_bytes(data, boundaries).dictionary_encode()
        ids, id_offsets = self._best_paths(segments.dictionary)
        segment_indices = segments.indices.to_numpy()
        counts = np.diff(id_offsets)[segment_indices]
        text_offsets = lengths_to_offsets(counts)[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int32)
        ids = ids[expand_ranges(id_offsets[segment_indices], counts)]
        return pa.ListArray.from_arrays(text_offsets, ids, mask=texts.is_null())

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Nulls are preserved.

        Control symbols and out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._surfaces)))
        data, offsets = flatten_bytes(self._surfaces.take(valid_ids))
        id_offsets = lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        texts = pc.if_else(
            token_ids.is_valid(), unflatten_bytes(data, offsets[id_offsets]), None
        )
        decoded = [
            None if text is None else text.removeprefix(b" ").decode(errors="replace")
            for text in texts.to_pylist()
        ]
        return pa.array(decoded, pa.string())

    def _best_paths(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all segments and each segment's offset into them."""
        data, offsets = flatten_bytes(segments)
        data = np.insert(data, offsets[1:], SEPARATOR)
        segment_starts = offsets + np.arange(len(offsets))
        depths = np.arange(len(data)) - np.repeat(
            segment_starts[:-1], np.diff(segment_starts)
        )
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        edges = self._edges(data)
        depth_order = np.argsort(depths.take(edges.starts), kind="stable")
        last_pieces = self._last_pieces(edges.take(depth_order), depths)
        ends = _backtrack(segment_starts[1:] - 1, self._sizes.take(last_pieces), depths)
        return last_pieces[ends], np.searchsorted(ends, segment_starts)

    def _last_pieces(self, edges: _Edges, depths: np.ndarray) -> np.ndarray:
        """Return the last piece of the best path to each byte. Edges must be sorted by depth."""
        best_scores = np.where(depths == 0, 0.0, -np.inf)
        last_pieces = np.zeros(len(depths), np.int32)
        vectorized_depth = np.count_nonzero(
            np.bincount(depths) >= MIN_VECTORIZED_SEGMENTS
        )
        depth_offsets = np.searchsorted(
            depths.take(edges.starts), np.arange(vectorized_depth + 1)
        ).tolist()

        # Vectorized Viterbi pass over all segments. Edges from one depth never share an end byte.
        for low, high in pairwise(depth_offsets):
            starts, stops, ids = edges.take(slice(low, high))
            totals = best_scores.take(starts) + self._scores.take(ids)
            improved = np.flatnonzero(totals > best_scores.take(stops))
            improved_stops = stops.take(improved)
            best_scores[improved_stops], last_pieces[improved_stops] = totals.take(
                improved
            ), ids.take(improved)

        # Finish the few longest segments in a scalar loop.
        best_view, pieces_view, scores = map(
            memoryview, (best_scores, last_pieces, self._scores)
        )
        remaining = map(memoryview, edges.take(slice(depth_offsets[-1], None)))
        for start, stop, id_ in zip(*remaining, strict=True):
            if (total := best_view[start] + scores[id_]) > best_view[stop]:
                best_view[stop], pieces_view[stop] = total, id_
        return last_pieces

    def _edges(self, data: np.ndarray) -> _Edges:
        """Return all piece matches, plus byte fallback edges for out-of-vocabulary characters."""
        char_starts = np.flatnonzero(_is_utf8_start_byte(data)).astype(np.int32)
        unmatched_widths = np.zeros(
            len(data), np.int32
        )  # byte width of each unmatched character
        unmatched_widths[char_starts] = np.diff(char_starts, append=len(data))
        unmatched_widths[data == SEPARATOR] = 0
        edges = []
        for length, starts, ids in self._trie.matches(data, char_starts):
            edges.append(_Edges(starts, starts + length, ids))
            unmatched_widths[starts[unmatched_widths.take(starts) == length]] = 0
        oov_starts = np.flatnonzero(unmatched_widths)
        fallback_starts = expand_ranges(
            oov_starts, unmatched_widths[oov_starts]
        ).astype(np.int32)
        edges.append(
            _Edges(
                fallback_starts,
                fallback_starts + 1,
                self._byte_ids[data[fallback_starts]],
            )
        )
        return _Edges(*map(np.concatenate, zip(*edges, strict=True)))


@cache
def load_tokenizer(model_file: str | None = None) -> UnigramTokenizer:
    """Load a SentencePiece model, by default from the TOKENIZER_DIR directory.

    BPE models store negated ranks instead of log scores. These are converted to log probabilities
    using Zipf's law.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=path)

    def get_piece(id_: int) -> str | int | None:
        if model.is_control(id_) or model.is_unknown(id_) or model.is_unused(id_):
            return None
        text = model.id_to_piece(id_)
        return int(text.strip("<>"), 16) if model.is_byte(id_) else text

    ids = range(model.get_piece_size())
    scores = np.array([model.get_score(id_) for id_ in ids])
    if (scores == np.round(scores)).all():
        frequencies = 1 / (1 + np.minimum(np.abs(scores), len(ids)))
        scores = np.log(frequencies / frequencies.sum())
    return UnigramTokenizer([get_piece(id_) for id_ in ids], scores)


def encode_documents(documents: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Tokenize each full `text`, adding the `token_ids` and `n_tokens` columns.

    Null text gives null ids and empty text an empty list; both count 0 tokens. Score ties go to the
    encoding with the longer last piece. Rows are encoded independently, regardless of document id.
    Other columns are preserved unless they share an output name. Empty input gives empty output.
    """
    ids = map_texts(documents, tokenizer.encode, "array<int>")
    count = F.coalesce(F.array_size("token_ids"), F.lit(0))
    return documents.withColumn("token_ids", ids).withColumn(
        "n_tokens", count.cast("long")
    )


def decoded_text(token_ids: Column | str, tokenizer: UnigramTokenizer) -> Column:
    """Decode a column of token ids to text. See `UnigramTokenizer.decode`."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk_slice in iter_chunk_slices(ids.value_lengths(), TOKENS_PER_BATCH):
                yield tokenizer.decode(ids[chunk_slice])

    return F.arrow_udf(decode, "string")(token_ids)


def encode_and_verify(documents: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` as in `encode_documents`, plus `round_trip`.

    `round_trip` is true if the ids decode to the original text. Both steps run in one worker pass.
    """

    def check_round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return make_struct_array(
            token_ids=ids,
            n_tokens=ids.value_lengths().fill_null(0).cast(pa.int64()),
            round_trip=pc.equal(tokenizer.decode(ids), texts).fill_null(True),
        )

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    result = map_texts(documents, check_round_trip, schema)
    return documents.select("doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )


def _backtrack(
    positions: np.ndarray, piece_sizes: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Return piece end offsets on the paths to `positions`, given each byte's last piece size."""
    on_path = np.zeros(len(depths), bool)
    while len(positions) >= MIN_VECTORIZED_SEGMENTS:
        on_path[positions] = True
        positions = positions - piece_sizes.take(positions)
        positions = positions[depths.take(positions) > 0]
    for position in positions.tolist():
        while depths.item(position):
            on_path[position] = True
            position -= piece_sizes.item(position)
    return np.flatnonzero(on_path)


def _decode_piece(piece: str | int | None) -> bytes:
    """Decode a piece. Whitespace markers become spaces, so literal markers need byte fallback."""
    if isinstance(piece, str):
        return piece.replace(WHITESPACE_MARKER, " ").encode()
    return b"" if piece is None else bytes([piece])


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
