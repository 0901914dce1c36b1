import math
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pytest

from tests.llm.support import with_conflicting_columns, words
from tests.support import frame, read_raw_rows, collect_tuples
from tillhouse.llm.queries import URL_RULES, url_verdicts
from tillhouse.llm.urls import Rule, apply_rules, filter_urls, gram_ratios

PAGES_SCHEMA = "page_id long, url string"


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://WWW.Example.ORG/en/12?x": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2#/es/": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://a.com:80/fr/": ("a.com:80", "/fr/", None, None),
        "x://É.com/de/\n/http://b.org/": (
            "É.com",
            "/de/\n/http://b.org/",
            "com/de/",
            "block",
        ),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = apply_rules(frame(spark, PAGES_SCHEMA, enumerate(expected)), URL_RULES)
    assert {row[1]: row[2:] for row in collect_tuples(actual)} == expected


def test_every_sample_page_is_classified(spark, sample):
    rows_by_page_id = {
        row.page_id: row for row in url_verdicts(spark, sample).collect()
    }
    for page in read_raw_rows(sample, "pages"):
        row, parts = rows_by_page_id.pop(page["page_id"]), urlsplit(page["url"])
        assert (row.host, row.path) == (parts.hostname, parts.path) and row.verdict in (
            "allow",
            "block",
        )
        assert row.rule or row.verdict == (
            "allow" if row.allow_probability >= 0.5 else "block"
        )
    assert not rows_by_page_id


def test_ngram_ratios_match_reference_witten_bell_model(spark):
    urls = [
        ("abab🙂ab", "allow"),
        ("abba", "allow"),
        ("bbbab", "block"),
        ("cab", "block"),
        ("abcd", None),
    ]
    next_char_counts = defaultdict(Counter)
    ngrams = set()
    for url, label in urls:
        for ngram in (
            f"\x02\x02{url}\x03"[start : start + 3] for start in range(len(url) + 1)
        ):
            ngrams.add(ngram)
            for context in ("", ngram[1], ngram[:2]):
                next_char_counts[label, context][ngram[2]] += 1

    def log_likelihood(label, ngram):
        probability = 1 / 256
        for counts in (
            next_char_counts[label, context] for context in ("", ngram[1], ngram[:2])
        ):
            if counts.total() >= 2:
                probability = (counts[ngram[2]] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return math.log(probability)

    actual = collect_tuples(
        gram_ratios(
            frame(spark, "url string, label string", urls), order=2, least_count=2
        )
    )
    expected = {
        ngram: log_likelihood("allow", ngram) - log_likelihood("block", ngram)
        for ngram in ngrams
    }
    assert {ngram: float(ratio) for ngram, ratio in actual} == pytest.approx(
        expected, abs=1e-5
    )


def test_classifier_generalizes_from_rule_matches_to_unmatched_urls(
    spark, many_partitions, plans
):
    def generate_urls(tld, language, count):
        return [
            f"http://{'-'.join(words(n + count, 3, language))}.{tld}/{n}"
            for n in range(count)
        ]

    urls = [
        *generate_urls("net", "aa", 50),
        *generate_urls("net", "bb", 50),
        *generate_urls("good", "aa", 400),
        *generate_urls("evil", "bb", 100),
    ]
    rules = [Rule("allow", "good", "/"), Rule("block", "evil", "/")]
    actual = collect_tuples(
        filter_urls(frame(spark, PAGES_SCHEMA, enumerate(urls)), rules).filter(
            "rule IS NULL"
        ),
        "page_id",
        "verdict",
    )
    assert (
        sum(
            verdict == ("allow" if page_id < 50 else "block")
            for page_id, verdict in actual
        )
        >= 97
    )
    assert not plans.python_steps()


def test_handles_edge_case_rows(spark):
    urls = [
        None,
        "",
        "http://a.org/",
        "http://b.org/x",
        "http://a.com/de/",
        "no scheme",
        "x://a.net/" + "xy" * 50_000,
    ]
    rows = [*enumerate(urls), (None, urls[2]), (2, urls[2])]
    pages = with_conflicting_columns(
        frame(spark, PAGES_SCHEMA, rows), "verdict", "ratio", "gram"
    )
    actual = collect_tuples(
        filter_urls(pages, URL_RULES), "page_id", "verdict", "gram", "allow_probability"
    )
    assert [row[1] for row in actual[:7]] == [
        "allow",
        "block",
        "block",
        "allow",
        "allow",
        "allow",
        "block",
    ]
    assert [(row[2], 0 <= row[3] <= 1) for row in actual[7:]] == [("other", True)] * 2


def test_urls_default_to_allow_without_training_data(spark):
    actual = filter_urls(frame(spark, PAGES_SCHEMA, [(1, "http://a.net/")]), [])
    assert collect_tuples(actual, "verdict", "allow_probability") == [("allow", 0.5)]
    assert filter_urls(frame(spark, PAGES_SCHEMA, []), URL_RULES).count() == 0
