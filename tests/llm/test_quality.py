import random
import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, lit

from rangefold.llm.quality import (
    QualityRules,
    assess_quality,
    filter_by_quality,
    quality_report,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    documents,
    random_sentence,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MENU = "Home | News | Our shop | Contact"


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def evaluate_quality(spark, texts, rules=QualityRules()):
    assessed = assess_quality(documents(spark, texts), rules)
    return [quality for _, quality in collect_sorted(assessed, "doc_id", "quality")]


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é", "<#>", " ", " ", "\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(30)]
    texts += [
        *EDGE_CASE_TEXTS,
        random_sentence(1, 100_000) + " " + random_sentence(1, 7),
        "spam " * 100_000,
    ]
    actual = [tuple(quality.values())[:6] for quality in evaluate_quality(spark, texts)]
    assert actual == list(map(plain_measures, texts))


def test_ngram_hash_collisions_do_not_count_as_repeats(spark):
    candidates = spark.range(500_000).selectExpr("md5(string(id)) AS word")
    words_by_hash = candidates.groupBy(F.hash("word", *map(lit, "abcd"))).agg(
        collect_set("word")
    )
    first, second = (
        words_by_hash.toDF("hash", "words").filter("size(words) = 2").first().words
    )
    texts = [
        f"{first} a b c d {second} a b c d",
        f"{first} a b c d {second} a b c d {first} a\nb c d",
    ]
    assert [
        quality["n_repeat_words"] for quality in evaluate_quality(spark, texts)
    ] == [0, 10]


def test_symbol_metrics_match_full_line_reference(spark):
    def reference_counts(line):
        n_words = len(WORD.findall(line))
        n_separators = len(re.findall(r"[|»›•·]| > ", line))
        n_runs = len(re.findall(r"[!?#*$%&~^]{2,}", line))
        is_menu = n_separators >= 2 and n_words - n_separators <= 4 * (n_separators + 1)
        is_noisy = n_runs >= 2 and 4 * n_runs > n_words or not re.search("[.!?]", line)
        return (
            plain_measures(line)[2],
            int(is_menu),
            int(n_words > 0 and not is_menu and is_noisy),
        )

    # Synthetic test data: random sequences of symbols.
    rng, symbols = random.Random(2), [*"|»›•·<>!?#*$%&~^", " > "]
    lines = [f"a{symbol * n}b{symbol * n}c." for symbol in symbols for n in (1, 2)]
    fragments = [*symbols, *"aé. \t\r" * 6]
    lines += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    metrics = ("n_symbols", "n_navigation_lines", "n_punctuation_lines")
    actual = [
        tuple(quality[name] for name in metrics)
        for quality in evaluate_quality(spark, [None, *lines])
    ]
    assert actual == list(map(reference_counts, ["", *lines]))


def test_plan_splits_text_into_lines_and_words_once(spark, sample_dir):
    plan = get_physical_plan(quality_report(spark, sample_dir))
    assert (plan.count("split("), plan.count(r"\S+")) == (1, 1)


def test_line_rules_remove_matching_lines_and_keep_prose(spark):
    cases = {
        MENU: "navigation",
        "Shop > Garden > Spades.": "navigation",
        "» Back to top": "navigation",
        "© 2020 Nobody. All Rights Reserved.": "boilerplate",
        "a heading without a mark": "punctuation",
        "BUY!! NOW!! CHEAP$$$ DEAL###": "punctuation",
        "": None,
        "No.": None,
        "Really?! I had not heard of that.": None,
        "We write a | b | c to say that any one of these three letters may stand here.": None,
        f"{random_sentence(2, 40)} It also has a privacy policy.": None,
    }
    body = random_sentence(1, 100)
    for (line, rule), quality in zip(
        cases.items(), evaluate_quality(spark, [f"{body}\n{x}" for x in cases])
    ):
        violations = [
            name for name in quality if name.endswith("_lines") and quality[name]
        ]
        assert violations == ([f"n_{rule}_lines"] if rule else []), line
        assert quality["text"] == (body if rule else f"{body}\n{line}")
        assert quality["kept"]


def test_document_is_dropped_when_too_much_text_is_removed(spark):
    body = random_sentence(1, 10)
    assert len(body) == 70
    texts = [
        f"{body}\n{'x' * 30}",
        f"{body}\n{'x' * 31}",
        f"{random_sentence(1, 9)}\nx",
    ]
    assert [quality["kept"] for quality in evaluate_quality(spark, texts)] == [
        True,
        False,
        False,
    ]
    assert evaluate_quality(spark, texts, QualityRules(max_lost_percent=50))[1]["kept"]


def test_filter_preserves_columns_and_duplicate_rows(spark):
    body = random_sentence(1)
    texts = [f"{MENU}\n{body}", body, body, body, *EDGE_CASE_TEXTS[:5]]
    docs = with_clashing_columns(
        documents(spark, texts, [1, 2, 2, None, 4, 5, 6, 7, 8])
    )
    filtered = filter_by_quality(docs)
    expected = [(doc_id, body, len(body)) for doc_id in (None, 1, 2, 2)]
    assert collect_sorted(filtered, "doc_id", "text", "n_chars") == expected
    assert_clashing_columns_survive(docs, filtered)
    assert filter_by_quality(documents(spark, [])).isEmpty()


def test_filter_decisions_match_quality_labels(spark, sample_dir):
    report = quality_report(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(report)
    labelled = report.join(spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id")
    pass_rate = avg(col("kept").cast("int"))
    rate_by_label = dict(
        labelled.filter("NOT base_failed").groupBy("quality").agg(pass_rate).collect()
    )
    assert rate_by_label[1] > 0.99 and rate_by_label[0] < 0.1
