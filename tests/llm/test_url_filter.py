"""Test URL parsing, rule matching and host reputation on synthetic URLs."""

import pytest

from tests import support
from tillwright.llm import queries
from tillwright.llm.url_filter import UrlRule, filter_urls


def collect_url_filter_results(spark, urls, outcomes=(), rules=()) -> dict:
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    outcomes_df = spark.createDataFrame(list(outcomes), "url string, bad boolean")
    return {row.url: row for row in filter_urls(pages_df, outcomes_df, rules).collect()}


def make_host_outcomes(host: str, n_bad: int, n_good: int) -> list[tuple[str, bool]]:
    return [(f"http://{host}/{page}", page < n_bad) for page in range(n_bad + n_good)]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://A.Example.NET/en/1?x=/y#z": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://net/a\nb://c/": ("net", "/a\nb://c/", "net/", "block"),
        "http://É.example.com/de/#": (
            "É.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://example.org/fr/": ("example.org", "/fr/", "org/fr/", "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
    }
    results = collect_url_filter_results(spark, expected, rules=queries.URL_RULES)
    assert {
        url: (r.host, r.path, r.rule, r.verdict) for url, r in results.items()
    } == expected


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/x/")]
    assert (
        collect_url_filter_results(spark, ["http://a.test/x/"], rules=rules)[
            "http://a.test/x/"
        ].verdict
        == "block"
    )


def test_host_reputation_shrinks_towards_domain_and_suffix_priors(spark):
    outcomes = [
        *(
            page
            for site in range(12)
            for page in make_host_outcomes(f"www.good{site}.test", 2, 38)
        ),
        *(
            page
            for site in "abc"
            for page in make_host_outcomes(f"{site}.spam.co.uk", 28, 2)
        ),
        *make_host_outcomes("shop.fine.co.uk", 1, 59),
        *make_host_outcomes("unlucky.good0.test", 1, 0),
        *make_host_outcomes("hacked.good1.test", 200, 0),
        (None, False),
        ("http://new.good0.test/", None),
    ]
    expected = {
        "http://a.spam.co.uk/": "block",
        "http://user@new.spam.co.uk:8080/": "block",
        "http://a.spam.co.uk/ok/": "allow",
        "http://new.fine.co.uk/": "allow",
        "http://unlucky.good0.test/": "allow",
        "http://new.good0.test/": "allow",
        "http://hacked.good1.test/": "block",
        "http://www.good1.test/": "allow",
        "http://never.seen.invalid/": "allow",
        "http://192.0.2.1/": "allow",
    }
    results = collect_url_filter_results(
        spark, expected, outcomes, [UrlRule("allow", "spam.co.uk", "/ok/")]
    )
    assert {url: row.verdict for url, row in results.items()} == expected
    assert all(0 <= row.bad_rate_low <= row.bad_rate <= 1 for row in results.values())
    assert (
        results["http://new.good0.test/"].bad_rate
        < results["http://unlucky.good0.test/"].bad_rate
    )
    labels = [is_bad for _, is_bad in outcomes if is_bad is not None]
    global_bad_rate = (sum(labels) + 0.5) / (len(labels) + 1)
    assert results["http://never.seen.invalid/"].bad_rate == pytest.approx(
        global_bad_rate
    )


def test_url_verdicts_cover_every_page_without_python_udfs(spark, corpus_dir, sample):
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    support.assert_scalable_plan(verdicts_df)
    expected_hosts = {
        page["page_id"]: page["url"].split("/")[2].lower() for page in sample("pages")
    }
    assert support.collect_rows(verdicts_df.select("page_id", "host")) == sorted(
        expected_hosts.items()
    )
