"""Tests for URL rules against a reference implementation, and URL templates on synthetic sites."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from streamledger.llm.queries import URL_RULES, url_verdicts
from streamledger.llm.url_filter import classify_urls
from streamledger.llm.url_templates import TreeSettings
from tests.builders import make_df
from tests.compare import sort_nulls_first, rows
from tests.llm.samples import index_by_id, add_conflicting_columns

VERDICT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def apply_reference_rules(page_id: int | None, url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(rule.name), rule.name, rule.verdict)
        for rule in URL_RULES
        if (host == rule.host or host.endswith("." + rule.host))
        and path.startswith(rule.path)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_url_verdicts_applies_longest_matching_rule(spark, data_root, capsys):
    pages = rows(
        pq.read_table(data_root / "sf0.01" / "pages.parquet"), "page_id", "url"
    )
    verdicts_df = url_verdicts(spark, str(data_root / "sf0.01"))
    assert rows(verdicts_df, *VERDICT_COLUMNS) == [
        apply_reference_rules(*page) for page in pages
    ]
    verdicts_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_handles_edge_case_rows(spark):
    urls = [None, "", "example.com/en/", "://", "x://COM/", "x://com", "x://telecom/"]
    urls += [
        "x://a.www.example.com/en/?u=y://b.net/fr/",
        "x://a.net#/es/",
        "x://a.net:80/es/\n",
    ]
    urls += ["x://É.net/es/"]
    pages = [*enumerate(urls), *[(None, "x://a.org/" + "deep/" * 50_000)] * 2]
    pages_df = add_conflicting_columns(
        make_df(spark, pages, "page_id bigint, url string"), "host", "label", "bad"
    )
    verdicts_df = classify_urls(pages_df, URL_RULES, tree=TreeSettings(depth=2))
    assert rows(verdicts_df, *VERDICT_COLUMNS) == sort_nulls_first(
        apply_reference_rules(*page) for page in pages
    )
    assert rows(verdicts_df, "page_id", "template", "bad")[0] == (
        None,
        "/deep/deep/**",
        "extra",
    )
    assert classify_urls(pages_df.limit(0), URL_RULES).count() == 0


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_unlabelled_urls_are_classified_by_template(request, session):
    usernames = [first + second for first in "bcdfgh" for second in "aeiou"]
    pages = [(f"/user/{name}/spam", True) for name in usernames]
    pages += [(f"/user/{name}/posts", False) for name in usernames]
    # Each prefix has too few URLs to be blocked alone, but they are similar enough to be merged.
    pages += [
        (f"/{prefix}/{n}", True)
        for prefix in ("bets", "loans", "pills")
        for n in range(6)
    ]
    pages += [(f"/news/{n}", n == 0) for n in range(30)]
    expected = {
        "http://a.example/user/newcomer/spam": ("/user/*/spam", "block"),
        "http://a.example/user/newcomer/posts": ("/user/*/posts", "allow"),
        "http://a.example/loans/77?ref=1": ("/{bets..pills}/{n}", "block"),
        "http://a.example/news/99/": ("/news/{n}", "allow"),
        "http://a.example/news/0123456789abcdef": ("/news/{id}", "allow"),
        "http://b.example/loans/77": ("/loans/{n}", "allow"),
    }
    data = [(f"http://a.example{path}", is_spam) for path, is_spam in pages]
    data += [("http://b.example/loans/1", True), *((url, None) for url in expected)]
    labelled_df = make_df(
        request.getfixturevalue(session), data, "url string, spam boolean"
    )
    results = index_by_id(classify_urls(labelled_df, label=col("spam")), "url")
    assert {
        url: (results[url]["template"], results[url]["verdict"]) for url in expected
    } == expected
    assert results["http://a.example/loans/77?ref=1"]["purity"] == pytest.approx(
        18.4 / 22
    )


def test_distinguishes_paths_with_long_common_prefix(spark):
    prefix = "/deep" * 2000
    data = [(f"http://a.example{prefix}/spam/{n}", True) for n in range(30)]
    data += [(f"http://a.example{prefix}/posts/{n}", False) for n in range(30)]
    expected = {
        f"http://a.example{prefix}/spam/99": (f"{prefix}/spam/{{n}}", "block"),
        f"http://a.example{prefix}/posts/99": (f"{prefix}/posts/{{n}}", "allow"),
        "http://b.example": ("/", "allow"),
        **{
            f"http://a.example{'/deep' * n}": ("/deep" * n, "allow")
            for n in range(1, 40)
        },
    }
    labelled_df = make_df(
        spark, data + [(url, None) for url in expected], "url string, spam boolean"
    )
    results = index_by_id(classify_urls(labelled_df, label=col("spam")), "url")
    assert {
        url: (results[url]["template"], results[url]["verdict"]) for url in expected
    } == expected
