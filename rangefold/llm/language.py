"""Word-based language identification with character n-gram backoff (Jauhiainen, 2016).

A known word is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its longest known n-grams. The language with the highest total score is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    concat,
    crc32,
    create_map,
    explode,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    split,
    xxhash64,
)

from rangefold.llm.batches import split_batch
from rangefold.llm.columns import map_sliding_windows, split_words
from rangefold.llm.corpus import read_documents, with_computed_column
from rangefold.scratch import materialize, working_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
# The model is sent to every task, with one score per feature and language.
MAX_MODEL_SCORES = 32_000_000
# Longer words contribute only their n-grams, so no feature exceeds this length.
MAX_WORD_LENGTH = 64

_LETTERS_PATTERN = r"\p{L}[\p{L}\p{M}]*"
_WHOLE_WORD = 0
_WORDS_PER_BATCH = 2**19


@dataclass(frozen=True)
class LanguageModel:
    """`rows[n]` maps each known n-gram, and `rows[0]` each known word, to its row in `scores`.

    `scores` has one column of log frequencies per language. Its last row is the fallback for words
    with no known features.
    """

    languages: list[str]
    rows: list[dict[str, int]]
    scores: np.ndarray


def train_language_model(
    docs: DataFrame,
    documents_per_language: int = 20_000,
    longest_gram: int = 5,
    min_frequency: float = 1e-5,
) -> LanguageModel:
    """Train on word and n-gram counts from `docs` (doc_id, text, lang), ignoring null lang rows.

    Languages with more than `documents_per_language` documents are downsampled by hash to about
    that many. To bound the model size, a feature is kept for a language only if its frequency among
    words, or n-grams of the same length, is at least `min_frequency`. Otherwise it is scored at a
    tenth of that threshold. Letter sequences longer than MAX_WORD_LENGTH, as in scripts without
    spaces, contribute all their n-grams but no word feature.
    """
    if not 1 <= longest_gram <= MAX_WORD_LENGTH:
        raise ValueError(f"longest_gram must be in [1, {MAX_WORD_LENGTH}]")
    labelled = docs.select("doc_id", "text", "lang").filter(col("lang").isNotNull())
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    doc_count_map = create_map(*map(lit, chain(*doc_counts.items()))).cast(
        "map<string, bigint>"
    )
    hash_bucket = pmod(xxhash64("doc_id", "text"), doc_count_map[col("lang")])
    sample = labelled.filter(hash_bucket < documents_per_language)

    with working_scope():
        counts = materialize(_count_features(sample, longest_gram))
        # Safe to broadcast: at most MAX_LANGUAGES rows per n-gram length.
        totals = broadcast(
            counts.groupBy("lang", "n").agg(F.sum("count").alias("total"))
        )
        frequency = (col("count") / col("total")).alias("frequency")
        features = counts.join(totals, ["lang", "n"]).select(
            "lang", "n", "feature", frequency
        )
        features = materialize(features.filter(col("frequency") >= min_frequency))
        if (
            features.select("n", "feature").distinct().count() * len(doc_counts)
            > MAX_MODEL_SCORES
        ):
            raise ValueError(
                "the model would be too large for a task; raise min_frequency"
            )
        return _build_language_model(
            features.toArrow(), longest_gram, math.log(min_frequency / 10)
        )


def identify_language(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add or replace `output_col` with a (lang, score) struct predicted from the text alone.

    `score` is the predicted language's probability under a uniform prior. Ties are broken
    alphabetically. The result is UNDETERMINED with score 0 if the text is null or has no letters,
    or if the model is empty. No rows are dropped.
    """

    @arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in split_batch(
                batch, pc.list_value_length(batch), _WORDS_PER_BATCH
            ):
                yield _predict(texts, model)

    return with_computed_column(docs, output_col, predict(_extract_words("text")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_documents(spark, data_dir)
    return identify_language(docs, train_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
    )


def _extract_words(text: str) -> Column:
    return split_words(lower(text), _LETTERS_PATTERN)


def _count_features(docs: DataFrame, longest_gram: int) -> DataFrame:
    """Return (lang, n, feature, count), extracting n-grams from distinct, space-padded words.

    Words are first split into overlapping chunks so that no row holds all n-grams of a long word.
    """
    words = docs.select("lang", explode(_extract_words("text")).alias("word"))
    words = words.groupBy("lang", "word").count()
    width = MAX_WORD_LENGTH + 2
    step = width - (longest_gram - 1)
    padded = concat(lit(" "), "word", lit(" "))
    chunk_array = regexp_extract_all(
        padded, lit(f"(?=(.{{1,{width}}})).{{1,{step}}}"), 1
    )
    chunks = words.select("lang", "count", explode(chunk_array).alias("stretch"))

    whole_word = regexp_extract_all("stretch", lit("^ (.+) $"), 1)
    letters = split("stretch", "")
    ngrams = [
        F.slice(map_sliding_windows(letters, n, concat), 1, step)
        for n in range(1, longest_gram + 1)
    ]
    feature_arrays = chunks.select(
        "lang", "count", posexplode(array(whole_word, *ngrams))
    )
    features = feature_arrays.selectExpr(
        "lang", "count", "pos AS n", "explode(col) AS feature"
    )
    grouped = features.filter(col("feature") != " ").groupBy("lang", "n", "feature")
    return grouped.agg(F.sum("count").alias("count"))


def _build_language_model(
    frequencies: pa.Table, longest_gram: int, unknown_score: float
) -> LanguageModel:
    languages = sorted(frequencies["lang"].unique().to_pylist())
    features = list(
        zip(frequencies["n"].to_pylist(), frequencies["feature"].to_pylist())
    )
    vocab: list[dict[str, int]] = [{} for _ in range(longest_gram + 1)]
    for index, (n, feature) in enumerate(sorted(set(features))):
        vocab[n][feature] = index
    scores = np.full(
        (sum(map(len, vocab)) + 1, len(languages)), unknown_score, np.float32
    )
    lang_indices = pc.index_in(
        frequencies["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    scores[[vocab[n][feature] for n, feature in features], lang_indices] = np.log(
        frequencies["frequency"]
    )
    return LanguageModel(languages, vocab, scores)


def _get_feature_indices(word: str, vocab: Sequence[dict[str, int]]) -> list[int]:
    """Return the score matrix rows for a word, backing off to its longest known n-grams."""
    if word in vocab[_WHOLE_WORD]:
        return [vocab[_WHOLE_WORD][word]]
    padded = f" {word} "
    for n in range(len(vocab) - 1, 0, -1):
        ngram_vocab = vocab[n]
        ngrams = (padded[start : start + n] for start in range(len(padded) - n + 1))
        if indices := [ngram_vocab[ngram] for ngram in ngrams if ngram in ngram_vocab]:
            return indices
    return [-1]


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """Predict languages by scoring each distinct word once and summing the scores per text."""
    lengths = pc.list_value_length(texts).to_numpy()
    predictions = np.full(len(texts), len(model.languages))
    probabilities = np.zeros(len(texts))
    if model.languages and lengths.any():
        words = texts.flatten().dictionary_encode()
        word_features = [
            _get_feature_indices(word, model.rows)
            for word in words.dictionary.to_pylist()
        ]
        counts = np.fromiter(map(len, word_features), np.int64)
        feature_indices = np.fromiter(chain.from_iterable(word_features), np.int64)
        offsets = np.cumsum(counts) - counts
        word_indices = words.indices.to_numpy()
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        totals = np.empty((len(texts), len(model.languages)))
        for lang_index, scores in enumerate(model.scores.T):
            word_scores = (
                np.add.reduceat(scores[feature_indices], offsets, dtype=np.float64)
                / counts
            )
            totals[:, lang_index] = np.bincount(
                text_indices, word_scores[word_indices], len(texts)
            )
        softmax_denominator = np.exp(totals - totals.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predictions = np.where(lengths > 0, totals.argmax(axis=1), predictions)
        probabilities = np.where(lengths > 0, 1 / softmax_denominator, probabilities)
    labels = pa.array([*model.languages, UNDETERMINED]).take(predictions)
    return pa.StructArray.from_arrays(
        [labels, pa.array(probabilities)], ["lang", "score"]
    )
