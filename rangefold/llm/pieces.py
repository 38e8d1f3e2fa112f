"""Arrow UDFs for SentencePiece encoding (unigram Viterbi search) and decoding.

Text is split at boundaries that no piece can span, which mostly fall between words. Arrow
dictionary encoding deduplicates the segments in each batch, so only distinct segments are encoded.
Their token ids are then gathered back into rows in one step.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    is_valid_utf8,
    make_valid_utf8,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from rangefold.llm.batches import (
    get_bytes_and_offsets,
    configure_arrow_batch_size,
    split_batch,
)
from rangefold.llm.corpus import (
    read_documents,
    unique_column_name,
    with_computed_column,
)
from rangefold.llm.trie import NO_VALUE, DoubleArrayTrie

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# As in SentencePiece, out-of-vocabulary characters get the lowest piece score minus this penalty.
_FALLBACK_PENALTY = 10.0
_MAX_CACHED_SEGMENTS = 2**17
_MAX_CACHED_SEGMENT_BYTES = 64


@dataclass(frozen=True)
class Vocabulary:
    """UTF-8 pieces by token id, with space markers as spaces. Control ids map to empty bytes."""

    surfaces: list[bytes]
    scores: list[float]
    byte_ids: list[int]
    fallback_score: float
    prefix: bytes
    trie: DoubleArrayTrie
    joinable: np.ndarray


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback. Defaults to DEFAULT_MODEL in TOKENIZER_DIR.

    Unigram model scores are log probabilities. BPE models store only merge ranks, which are
    converted to log probabilities using Zipf's law. The resulting ids are valid for that model and
    decode to the same text, but may differ from those produced by applying its merges.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=str(model_file))
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{model_file} has no byte fallback")
    special_token_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    pieces = {
        model.id_to_piece(id_).replace(SPACE_MARKER, " ").encode(): id_
        for id_ in ids
        if not any(is_special(id_) for is_special in special_token_checks)
    }
    scores = [model.get_score(id_) for id_ in ids]
    if all(score.is_integer() for score in scores):
        harmonic_sum = sum(1 / rank for rank in range(1, len(pieces) + 1))
        for rank, id_ in enumerate(
            sorted(pieces.values(), key=lambda id_: -scores[id_]), 1
        ):
            scores[id_] = -math.log(rank * harmonic_sum)

    surfaces = {id_: piece for piece, id_ in pieces.items()}
    surfaces |= {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)}
    # Two bytes are joinable if they can be adjacent within a piece or a UTF-8 character.
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for pair in {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}:
        joinable[pair[0], pair[1]] = True
    return Vocabulary(
        surfaces=[surfaces.get(id_, b"") for id_ in ids],
        scores=scores,
        byte_ids=byte_ids,
        fallback_score=min(scores) - _FALLBACK_PENALTY,
        prefix=b" " if model.normalize("a").startswith(SPACE_MARKER) else b"",
        trie=DoubleArrayTrie.build(pieces),
        joinable=joinable,
    )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as the token ids of its highest-scoring segmentation.

    Out-of-vocabulary characters fall back to byte ids. Text is not normalised, so any valid text
    round-trips through `decode`, even if it contains a literal space marker. Null text returns null
    and empty text returns an empty array. Ties are broken in favour of the longer final piece.
    """

    @arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, ids in _encode_batches(batches, vocabulary):
            yield ids

    return encode_batches(make_valid_utf8(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, converting space markers to spaces and removing the dummy prefix.

    Null input returns null. Control, null and out-of-range ids are skipped, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    surfaces = vocabulary.surfaces
    prefix = vocabulary.prefix

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_rows = _make_decoder(surfaces, prefix)
        for batch in batches:
            yield from map(decode_rows, split_batch(batch, pc.list_value_length(batch)))

    return decode_batches(ids)


def tokenize(
    docs: DataFrame, vocabulary: Vocabulary, output: str = "token_ids"
) -> DataFrame:
    """Add or replace the column `output` with each text's token ids, preserving all rows."""
    configure_arrow_batch_size(docs.sparkSession)
    return with_computed_column(docs, output, encode("text", vocabulary))


def tokenize_and_verify(
    docs: DataFrame, vocabulary: Vocabulary, *passthrough_cols: str
) -> DataFrame:
    """Return doc_id, `passthrough_cols`, token_ids, n_tokens and `round_trip` for each row.

    `round_trip` is true if the ids decode to the original text, checked in the same Python worker.
    Null text has null ids and 0 tokens.
    """

    @arrow_udf("ids array<int>, same boolean")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_rows = _make_decoder(vocabulary.surfaces, vocabulary.prefix)
        for texts, ids in _encode_batches(batches, vocabulary):
            matches_input = pc.equal(decode_rows(ids), texts)
            yield pa.StructArray.from_arrays([ids, matches_input], ["ids", "same"])

    configure_arrow_batch_size(docs.sparkSession)
    temp_col = unique_column_name(docs, "encoded")
    encoded_df = docs.withColumn(temp_col, encode_and_decode(make_valid_utf8("text")))
    ids = col(temp_col).ids
    matches_input = col(temp_col).same & is_valid_utf8("text")
    return encoded_df.select(
        "doc_id",
        *passthrough_cols,
        ids.alias("token_ids"),
        zeroifnull(array_size(ids)).cast("long").alias("n_tokens"),
        (col("text").isNull() | matches_input).alias("round_trip"),
    )


def piece_tokens(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to its text."""
    return tokenize_and_verify(
        read_documents(spark, data_dir), load_vocabulary(model_file)
    )


def viterbi(segment: bytes, vocabulary: Vocabulary) -> array:
    """Return the highest-scoring token ids for a segment of complete UTF-8 characters.

    Uses 12 bytes of memory per input byte.
    """
    base = vocabulary.trie.base
    check = vocabulary.trie.check
    value = vocabulary.trie.value
    scores, size = vocabulary.scores, len(segment)
    best_scores = array("d", [-math.inf]) * (size + 1)
    last_piece_ids = array("i", [NO_VALUE]) * (size + 1)
    start, best_scores[0] = 0, 0.0
    while start < size:
        lead_byte = segment[start]
        prefix_score = best_scores[start]
        next_start = start + (
            1
            if lead_byte < 0x80
            else 2 if lead_byte < 0xE0 else 3 if lead_byte < 0xF0 else 4
        )
        node, end = 0, start
        while end < size and check[child := base[node] + segment[end]] == node:
            node, end, piece_id = child, end + 1, value[child]
            if (
                piece_id != NO_VALUE
                and (score := prefix_score + scores[piece_id]) > best_scores[end]
            ):
                best_scores[end], last_piece_ids[end] = score, piece_id
        if (score := prefix_score + vocabulary.fallback_score) > best_scores[
            next_start
        ]:
            best_scores[next_start], last_piece_ids[next_start] = score, NO_VALUE
        start = next_start

    ids, end = array("i"), size
    while end:
        # No piece ends mid-character, so out-of-vocabulary characters are backtracked byte by byte.
        if (piece_id := last_piece_ids[end]) == NO_VALUE:
            piece_id = vocabulary.byte_ids[segment[end - 1]]
        ids.append(piece_id)
        end -= len(vocabulary.surfaces[piece_id])
    ids.reverse()
    return ids


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield (texts, token ids) for each sub-batch, caching the encodings of short segments."""
    encode_cached = lru_cache(_MAX_CACHED_SEGMENTS)(
        lambda segment: viterbi(segment, vocabulary).tobytes()
    )

    def encode_segment(segment: bytes) -> bytes:
        is_cacheable = len(segment) <= _MAX_CACHED_SEGMENT_BYTES
        return (
            encode_cached(segment)
            if is_cacheable
            else viterbi(segment, vocabulary).tobytes()
        )

    for batch in batches:
        for texts in split_batch(batch, pc.binary_length(batch)):
            raw = texts.cast(pa.binary())
            prefixed = pc.binary_join_element_wise(vocabulary.prefix, raw, b"")
            encoder_input = pc.if_else(pc.equal(raw, b""), raw, prefixed)
            yield texts, _encode_texts(
                encoder_input, vocabulary.joinable, encode_segment
            )


def _make_decoder(
    surfaces: list[bytes], prefix: bytes
) -> Callable[[pa.Array], pa.Array]:
    lookup_table = pa.array([*surfaces, b""], pa.binary())
    empty_id = len(surfaces)

    def decode_rows(rows: pa.Array) -> pa.Array:
        ids = rows.flatten().fill_null(empty_id).to_numpy()
        pieces = lookup_table.take(
            np.where((ids >= 0) & (ids < empty_id), ids, empty_id)
        )
        joined = pc.binary_join(
            _unflatten(pieces, pc.list_value_length(rows)), b""
        ).to_pylist()
        texts = [
            raw and raw.removeprefix(prefix).decode(errors="replace") for raw in joined
        ]
        return pa.array(texts, pa.string())

    return decode_rows


def _encode_texts(
    texts: pa.Array, joinable: np.ndarray, encode_segment: Callable[[bytes], bytes]
) -> pa.Array:
    data, text_offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~joinable[data[:-1], data[1:]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()

    encodings = pa.array(
        map(encode_segment, segments.dictionary.to_pylist()), pa.large_binary()
    )
    packed_ids, segment_offsets = get_bytes_and_offsets(
        encodings.take(segments.indices)
    )
    ids = packed_ids.view(np.int32)
    token_counts = (
        np.diff(segment_offsets[np.searchsorted(boundaries, text_offsets)])
        // ids.itemsize
    )
    return _unflatten(pa.array(ids), pc.if_else(texts.is_valid(), token_counts, None))


def _unflatten(values: pa.Array, lengths: pa.Array) -> pa.Array:
    """Split a flat array into lists of the given lengths. A null length produces a null list."""
    offsets = np.append(0, np.cumsum(lengths.fill_null(0).to_numpy()))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=lengths.is_null()
    )
