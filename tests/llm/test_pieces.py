import os
import random
import struct
import tracemalloc
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rangefold.llm.license_texts import NOTICES
from rangefold.llm.pieces import (
    DEFAULT_MODEL,
    SPACE_MARKER,
    tokenize_and_verify,
    decode,
    load_vocabulary,
    piece_tokens,
    tokenize,
    viterbi,
)
from rangefold.llm.trie import NO_VALUE, DoubleArrayTrie
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    documents,
    random_sentence,
    with_clashing_columns,
)
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return SentencePieceProcessor(model_file=model_file)


def look_up(trie, key):
    node = 0
    for byte in key:
        if trie.check[trie.base[node] + byte] != node:
            return NO_VALUE
        node = trie.base[node] + byte
    return trie.value[node]


@settings(max_examples=200)
@given(st.lists(st.binary(max_size=4), unique=True), st.lists(st.binary(max_size=5)))
def test_trie_lookup_matches_dict(keys, probe_keys):
    entries = {key: index for index, key in enumerate(keys)}
    trie = DoubleArrayTrie.build(entries)
    for key in [*keys, *probe_keys, *(key[:-1] for key in keys)]:
        assert look_up(trie, key) == entries.get(key, NO_VALUE)


def test_viterbi_finds_highest_scoring_segmentation(vocabulary):
    fallback_ids = set(vocabulary.byte_ids)
    scores = {
        surface.decode(): vocabulary.scores[id_]
        for id_, surface in enumerate(vocabulary.surfaces)
        if surface and id_ not in fallback_ids
    }

    @cache
    def best_score(text):
        prefixes = (text[:end] for end in range(1, len(text) + 1))
        return max(
            (scores[p] + best_score(text[len(p) :]) for p in prefixes if p in scores),
            default=0,
        )

    rng = random.Random(1)
    for _ in range(500):
        text = "".join(
            rng.choices(["the", "ing", "r", "é", " ", " ", "tion", "中", "-"], k=7)
        )
        ids = viterbi(text.encode(), vocabulary)
        assert b"".join(vocabulary.surfaces[id_] for id_ in ids) == text.encode()
        assert sum(vocabulary.scores[id_] for id_ in ids) == pytest.approx(
            best_score(text)
        )


def test_out_of_vocabulary_character_uses_byte_fallback(vocabulary, library):
    ids = viterbi(" the\U0001d11e\n".encode(), vocabulary)
    assert (
        " ".join(library.id_to_piece(list(ids)))
        == "▁the <0xF0> <0x9D> <0x84> <0x9E> <0x0A>"
    )


def test_chunked_tokenization_preserves_ids_and_round_trips(spark, vocabulary):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a" * 50_000,
        " " * 1000,
        random_sentence(1, 20_000),
        None,
    ]
    texts += ["".join(map(chr, rng.choices(range(0x3000), k=40))) for _ in range(20)]
    actual = collect_sorted(
        tokenize_and_verify(documents(spark, texts).coalesce(2), vocabulary)
    )
    for text, (_, ids, count, round_trip) in zip(texts, actual, strict=True):
        unchunked_ids = list(viterbi(b" " + text.encode(), vocabulary)) if text else []
        assert (
            round_trip
            and count == len(unchunked_ids)
            and (ids is None) == (text is None)
        )
        # In a long run of one character, segmentations with tied scores may differ in piece order.
        assert sorted(ids or []) == sorted(unchunked_ids)


def test_sentencepiece_decodes_ids_to_original_text(
    spark, sample_dir, vocabulary, library
):
    texts = collect_sorted(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    actual = collect_sorted(piece_tokens(spark, sample_dir))
    assert [(doc_id, library.decode(ids)) for doc_id, ids, _, _ in actual] == texts
    assert all(round_trip for *_, round_trip in actual)
    for (_, text), (_, ids, _, _) in zip(texts, actual):
        viterbi_score, bpe_score = (
            sum(vocabulary.scores[i] for i in x) for x in (ids, library.encode(text))
        )
        assert viterbi_score >= bpe_score - 1e-6


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (0, None),
        (1, []),
        (2, [1, word_id, None, -5, 10**6, word_id, 2]),
        (3, [lead_byte_id]),
    ]
    df = spark.createDataFrame(rows, "n int, ids array<int>")
    actual = collect_sorted(df, "n", decode("ids", vocabulary))
    assert actual == [(0, None), (1, ""), (2, "the the"), (3, "\ufffd")]


def test_tokenize_preserves_rows_and_columns(spark, vocabulary):
    docs = with_clashing_columns(documents(spark, ["a", "a", "a"], [None, 1, 1]))
    tokens = tokenize(docs, vocabulary)
    assert_clashing_columns_survive(docs, tokens.drop("token_ids"))
    assert tokens.count() == 3 and tokens.select("token_ids").distinct().count() == 1
    assert tokenize_and_verify(documents(spark, []), vocabulary).collect() == []


def as_unigram_model(processor, scores):
    """Serialize the processor's pieces with the given scores as a unigram model protobuf."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(id_):
        type_checks = {
            2: processor.is_unknown,
            3: processor.is_control,
            6: processor.is_byte,
        }
        piece_type = next(
            (code for code, predicate in type_checks.items() if predicate(id_)), 1
        )
        text = encode_field(1, processor.id_to_piece(id_).encode())
        return encode_field(
            1,
            text
            + b"\x15"
            + struct.pack("<f", scores[id_])
            + b"\x18"
            + bytes([piece_type]),
        )

    unigram = b"\x18\x01"
    byte_fallback = b"\x98\x02\x01"
    keep_spaces = b"\x20\x00"
    options = encode_field(2, unigram + byte_fallback) + encode_field(3, keep_spaces)
    return b"".join(map(encode_piece, range(len(scores)))) + options


def test_unigram_model_ids_match_sentencepiece(spark, vocabulary, library, tmp_path):
    model_file = tmp_path / "unigram.model"
    model_file.write_bytes(as_unigram_model(library, vocabulary.scores))
    # SentencePiece treats a literal space marker as a space, so such text cannot round-trip.
    texts = [text.replace(SPACE_MARKER, "") for text in EDGE_CASE_TEXTS[1:]]
    texts += [random_sentence(seed, 12) for seed in range(500)] + [
        notice for _, notice in NOTICES
    ]
    actual = tokenize(documents(spark, texts), load_vocabulary(model_file))
    expected = SentencePieceProcessor(model_file=str(model_file)).encode(texts)
    assert collect_sorted(actual, "doc_id", "token_ids") == list(enumerate(expected))


def test_viterbi_peak_memory_is_low_for_long_text_without_spaces(vocabulary):
    text = b"the" * 10_000
    tracemalloc.start()
    ids = viterbi(text, vocabulary)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert b"".join(vocabulary.surfaces[id_] for id_ in ids) == text
    assert peak < 20 * len(text)
