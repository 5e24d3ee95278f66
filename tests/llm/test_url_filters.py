"""Test URL filter verdicts against brute-force rule matching, using synthetic URLs."""

import re
from itertools import product

import pytest

from shelfscope.llm.jobs import screen_urls
from shelfscope.llm.queries import url_verdicts
from shelfscope.llm.tables import PAGES, URL_RULES
from shelfscope.llm.url_filters import apply_url_rules, create_rules_table
from shelfscope.operators import skew
from shelfscope.statements import load_statement
from tests.llm.corpora import assert_pages_match_sql, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows, save

HOSTS = [
    "example.com",
    "WWW.Example.com",
    "a.www.example.com",
    "badexample.com",
    "com",
    ".com",
]
HOSTS += [
    "example.com.",
    "example.com:80",
    "me@example.net",
    "É.example.net",
    "a..net",
    "",
]
PATHS = ["", "/", "/en", "/en/", "/EN/", "/english", "/en/a/b", "//en/"]
PATHS += ["/es/?q=/", "?/fr/", "#/en/"]
URLS = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
URLS += [None, "", "example.com/en/", "://"]
URLS += ["x?u=http://example.com/en/", "a://b://example.net/fr/"]
URLS += [
    "http://" + "a." * 50_000 + "example.com/en/" + "b/" * 50_000,
    "http://example.net/fr/\n",
]

RULES = [
    ("allow", "com", "/"),
    ("block", "Example.com", "/en"),
    ("allow", "example.com", "/en/a/"),
    ("block", "www.example.com", "/e"),
    ("allow", "net", "/fr/"),
    ("block", "net", "/fr/"),
    ("block", "net", "/fr/"),
    ("allow", "me@example.net", None),
]
IGNORED_RULES = [
    ("block", None, "/"),
    (None, "net", "/"),
    ("block", "", ""),
    ("block", "ne", "t/"),
]


def reference_verdict(url):
    host, path = (re.findall(r"://([^/?#]*)([^?#]*)", url or "") or [("", "")])[0]
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in (
            (v, d.lower(), p or "") for v, d, p in RULES
        )
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("review", None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize(("prefix_bytes", "broadcast_bytes"), [(4, 1 << 20), (0, 0)])
def test_longest_matching_rule_takes_precedence(
    spark, monkeypatch, prefix_bytes, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(None, URLS[3]), *enumerate(URLS)]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id bigint, url string", rows + rows[:5])
    )
    rules_df = create_rules_table(spark, RULES + IGNORED_RULES)
    verdicts_df = apply_url_rules(
        pages_df, rules_df, default="review", prefix_bytes=prefix_bytes
    )
    assert collect_sorted_rows(verdicts_df) == [
        (page_id, *reference_verdict(url)) for page_id, url in rows
    ]


def test_handles_empty_rules_and_empty_pages(spark):
    pages_df = create_df(spark, "page_id bigint, url string", [(1, "http://a/b")])
    default_verdicts_df = apply_url_rules(pages_df, create_rules_table(spark, []))
    assert collect_sorted_rows(default_verdicts_df) == [
        (1, "http://a/b", "a", "/b", None, "allow")
    ]
    assert (
        collect_sorted_rows(
            apply_url_rules(pages_df.limit(0), create_rules_table(spark, RULES))
        )
        == []
    )


def test_url_verdicts_match_reference_sql(spark, sample_tables, tmp_path):
    save(tmp_path, PAGES, [(page_id, url, None) for page_id, url in enumerate(URLS)])
    for data_dir in (sample_tables, str(tmp_path)):
        assert_pages_match_sql(
            url_verdicts(spark, data_dir), load_statement("url_verdicts"), data_dir
        )


def test_url_canonicalization_prevents_rule_bypass(spark, tmp_path):
    cases = [
        ("http://me:a@b@Example.COM.:8080/en/", "example.com", "/en/", "block"),
        (
            " http://www..%45xam\tple.com/%65n/100% ",
            "www.example.com",
            "/en/100%",
            "block",
        ),
        (
            "http://example.com//fr/a/../.././en/a+b/%2E%2e",
            "example.com",
            "/en/",
            "block",
        ),
        ("http://example.com/../../en/%C3%A9+?q=/..", "example.com", "/en/é+", "block"),
        (
            "http://example.com\\en\\@example.org",
            "example.com",
            "/en/@example.org",
            "block",
        ),
        (
            "http://example.com" + "/a/.." * 5000 + "/en/",
            "example.com",
            "/en/",
            "block",
        ),
        ("http://example.com/en/../fr", "example.com", "/fr", "allow"),
        ("http://example.com/en%2F", "example.com", "/en%2F", "allow"),
        ("http://example.com@example.org/en/", "example.org", "/en/", "allow"),
        ("http://[::1]:80", "[::1]", "/", "allow"),
        (None, "", "/", "allow"),
    ]
    save(tmp_path, PAGES, [(n, url, None) for n, (url, *_) in enumerate(cases)])
    save(tmp_path, URL_RULES, [("block", "example.com", "/en/")])
    input_paths = (table.path(str(tmp_path)) for table in (PAGES, URL_RULES))
    verdicts_df = screen_urls(spark, *input_paths, str(tmp_path / "verdicts")).drop(
        "rule"
    )
    assert collect_sorted_rows(verdicts_df) == [
        (n, *case) for n, case in enumerate(cases)
    ]
