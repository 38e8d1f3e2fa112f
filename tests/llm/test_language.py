import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from rangefold.llm.language import (
    MAX_WORD_LENGTH,
    document_languages,
    identify_language,
    train_language_model,
)
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    with_clashing_columns,
)
from tests.support import frame, collect_sorted

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    # Two synthetic languages. "kal" is a word in the second, but its n-grams resemble the first.
    rows = [
        (1, "kala kala kalama so", "aa"),
        (None, "Muné kal so so", "bb"),
        (2, "x", None),
    ]
    return train_language_model(frame(spark, LABELLED_SCHEMA, [*rows, (3, None, "cc")]))


def predict(spark, model, texts):
    rows = collect_sorted(
        identify_language(documents(spark, texts), model), "doc_id", "language.*"
    )
    return [row[1:] for row in rows]


def test_known_word_is_scored_by_frequency(spark, model):
    assert model.languages == ["aa", "bb"]
    assert model.scores[model.rows[0]["so"]] == pytest.approx(
        [math.log(1 / 4), math.log(2 / 4)]
    )
    single_pred, repeated_pred = predict(spark, model, ["so", "So, 1 SO!"])
    assert single_pred == ("bb", pytest.approx(2 / 3)) and repeated_pred == (
        "bb",
        pytest.approx(4 / 5),
    )


def test_only_unseen_words_back_off_to_shorter_ngrams(spark, model):
    predictions = predict(
        spark, model, ["kal", "kalax", "xxunxx", "xéx", "xkalamxunxunxunx"]
    )
    assert [lang for lang, _ in predictions] == ["bb", "aa", "bb", "bb", "aa"]


def test_handles_texts_without_known_features(spark, model):
    predictions = predict(
        spark, model, [None, "", "12 + 3 \u0301 😀", "中文", "kala " * 200_000]
    )
    assert predictions == [("und", 0.0)] * 3 + [("aa", 0.5), ("aa", 1.0)]
    empty_model = train_language_model(frame(spark, LABELLED_SCHEMA, []))
    assert predict(spark, empty_model, ["kala"]) == [("und", 0.0)]


def test_preserves_input_rows_and_columns(spark, model):
    docs_df = with_clashing_columns(documents(spark, ["kala"] * 3, [None, 1, 1]))
    result_df = identify_language(docs_df, model)
    assert collect_sorted(result_df, "doc_id", "language.lang") == [
        (None, "aa"),
        (1, "aa"),
        (1, "aa"),
    ]
    assert_clashing_columns_survive(docs_df, result_df.drop("language"))
    assert predict(spark, model, []) == []


def test_training_downsamples_only_high_resource_languages(spark):
    rows = [
        (n, "".join(chr(97 + int(digit)) for digit in f"{n:04}"), "big")
        for n in range(2000)
    ]
    labelled_df = frame(spark, LABELLED_SCHEMA, [*rows, (-1, "rare", "small")])
    vocabulary = train_language_model(labelled_df, documents_per_language=200).rows[0]
    assert "rare" in vocabulary and 150 < len(vocabulary) < 250


def test_each_ngram_is_counted_once_for_any_word_length(spark):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("aé𠀀", k=length)) for length in [*range(1, 200), 20_000]
    ]
    model = train_language_model(
        frame(spark, LABELLED_SCHEMA, [(1, " ".join(words), "aa")])
    )
    assert set(model.rows[0]) == {
        word for word in words if len(word) <= MAX_WORD_LENGTH
    }
    for n in range(1, 6):
        padded = (f" {word} " for word in words)
        counts = Counter(
            word[i : i + n] for word in padded for i in range(len(word) - n + 1)
        )
        del counts[" "]
        actual = {ngram: model.scores[row, 0] for ngram, row in model.rows[n].items()}
        expected = {
            ngram: math.log(count / counts.total()) for ngram, count in counts.items()
        }
        assert actual == pytest.approx(expected)


def test_held_out_accuracy(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out_df = (
        document_languages(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    accuracy, count = held_out_df.agg(
        avg(expr("int(lang = lang_pred)")), F.count("*")
    ).first()
    assert accuracy > 0.97 and 0.25 < count / labels_df.count() < 0.42
