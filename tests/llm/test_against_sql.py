import pyarrow.parquet as pq
import pytest

from rangefold.llm import exact_dedup, line_dedup, near_dedup, sql, url_filter
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_sentence,
)
from tests.support import arrow_table, assert_equals_sql, check_concurrently

EXPECTED_SQL = {
    url_filter.url_verdicts: sql.URL_VERDICTS,
    near_dedup.near_copies: sql.NEAR_DUPLICATES,
    exact_dedup.exact_copies: sql.EXACT_DUPLICATES,
    line_dedup.shared_lines: sql.DUPLICATE_LINES,
}

URLS = (
    None,
    "",
    "example.org/es/1",
    "://",
    "http://org",
    "http://org/",
    "HTTP://WWW.Example.ORG/es/É",
    "http://example.org/ES/",
    "http://example.org/en/1",
    "http://example.org/en/2",
    "http://badexample.org/es/",
    "http://example.org.net/es/",
    "http://example.org:80/es/",
    "http://a.com?next=http://b.org/",
    "http://a.com#/de/",
    "http://É.com/de/x\ny?z#w",
    "x://.com/fr/",
)


def write_corpus(output_dir, texts, urls):
    rows = [
        (3 * index - 20, text, None, None, None) for index, text in enumerate(texts)
    ]
    pq.write_table(
        arrow_table(DOCUMENTS_SCHEMA, rows), output_dir / "documents.parquet"
    )
    pages = arrow_table("page_id bigint, url string", list(enumerate(urls)))
    pq.write_table(pages, output_dir / "pages.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dirs(sample_dir, tmp_path_factory):
    footer = "É: this made-up footer has over forty characters."
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(text and text.upper() for text in EDGE_CASE_TEXTS),
    ]
    texts += [
        replace_random_words(random_sentence(0, 200), seed, seed % 5)
        for seed in range(20)
    ]
    texts += [
        f"{random_sentence(n)}\n{footer}\n\t{footer.upper()} \n{footer.lower()}"
        for n in range(6)
    ]
    edge_case_dir = write_corpus(tmp_path_factory.mktemp("odd"), texts, URLS)
    return [
        sample_dir,
        edge_case_dir,
        write_corpus(tmp_path_factory.mktemp("empty"), [], []),
    ]


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, corpus_dirs, query):
    check_concurrently(
        corpus_dirs,
        lambda path: assert_equals_sql(query(spark, path), EXPECTED_SQL[query], path),
    )
