import random
import re

import duckdb
import pytest

from tests.llm import samples
from txnlake.llm import queries
from txnlake.llm.url_filter import UrlRule, apply_url_rules
from txnlake.session import create_local_df


def make_urls_df(spark, urls):
    return create_local_df(spark, zip(urls), "url string")


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = conn.sql(queries.URL_VERDICTS_SQL).fetchall()
    assert sorted(
        map(tuple, queries.get_url_verdicts(spark, sample_dir).collect())
    ) == sorted(expected)


def test_handles_edge_case_urls(spark):
    long_path = "/es/" + "x" * 200_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "HTTP://WWW.Example.ORG/es/#x": (
            "www.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "://example.org/en/12?q": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://É\n.com/de/é": ("É\n.com", "/de/é", "com/de/", "block"),
        "http://a.net/b.com/de/?u=http://c.com/de/": (
            "a.net",
            "/b.com/de/",
            None,
            "allow",
        ),
        "http://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    }
    urls_df = samples.with_conflicting_columns(make_urls_df(spark, [*expected] * 2))
    results = apply_url_rules(
        urls_df.selectExpr("*", "1 AS Rule"), queries.URL_RULES
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == expected
    assert len(results) == 2 * len(expected) and samples.conflicting_columns_preserved(
        results
    )


def test_random_glob_rules_match_regex_reference(spark):
    rng = random.Random(0)

    def generate_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def matches_rule(rule: UrlRule, host: str, path: str) -> bool:
        regex_parts = (
            re.escape(rule.pattern)
            .replace(r"\*", ".*")
            .replace(r"\?", ".")
            .partition("/")
        )
        host_match = re.fullmatch(rf"(.*\.)?{regex_parts[0]}", host)
        return bool(host_match and re.match("".join(regex_parts[1:]), path))

    patterns = {
        generate_string("abé.ab*?", 3, 5)
        + rng.choice(["", "/" + generate_string("abé/*?", 0, 5)])
        for _ in range(90)
    }
    rules = [
        UrlRule(rng.choice(["allow", "block"]), pattern) for pattern in sorted(patterns)
    ]
    urls = [
        f"x://{generate_string('abé.', 0, 7)}{generate_string('abé/', 0, 7)}"
        for _ in range(3000)
    ]
    results = apply_url_rules(
        make_urls_df(spark, urls), rules, default="block"
    ).collect()
    for row in results:
        matching_rules = [
            rule for rule in rules if matches_rule(rule, row.host, row.path)
        ]
        best_rule = min(
            matching_rules,
            key=lambda r: (-len(r.pattern), r.verdict != "block"),
            default=None,
        )
        expected = (
            (best_rule.pattern, best_rule.verdict) if best_rule else (None, "block")
        )
        assert (row.rule, row.verdict) == expected
    assert len({row.rule for row in results}) > 30


def test_empty_rules_empty_input_and_invalid_verdict(spark):
    assert (
        apply_url_rules(make_urls_df(spark, ["http://a.org/"]), []).first().verdict
        == "allow"
    )
    assert apply_url_rules(make_urls_df(spark, []), queries.URL_RULES).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "org/")
