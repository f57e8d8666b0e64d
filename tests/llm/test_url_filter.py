"""Test Bloom filter cascades and URL rules against brute-force matching."""

import random
import re

import pytest
from pyspark.sql.functions import col, expr

from hourmill.llm import queries
from hourmill.llm.bloom_cascade import BloomCascade
from hourmill.llm.url_filter import classify_urls
from hourmill.operators.reshape import create_local_dataframe
from tests.llm.corpus import create_documents_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    explain_plan,
    collect_sorted_rows,
)


def run_url_filter(spark, urls, rules, **options):
    pages = create_documents_df(spark, [(None, url) for url in urls]).withColumnRenamed(
        "text", "url"
    )
    rules = create_local_dataframe(
        spark, rules, "host string, path string, verdict string"
    )
    return classify_urls(pages, rules, **options)


def test_cascade_with_high_false_positive_rate_adds_levels_and_stays_exact(spark):
    universe = spark.range(3000).select("id", col("id").cast("string").alias("key"))
    cascade = BloomCascade.of(universe.filter("id % 10 = 0"), universe, n_hashes=2)
    assert len(cascade.levels) > 4
    assert universe.filter(
        cascade.contains(col("key")) != expr("id % 10 = 0")
    ).isEmpty()


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "https://A.Example.NET/en/x?q=/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("x://net/", "net", "/", "net/", "block"),
        ("x://net/", "net", "/", "net/", "block"),
        ("http://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/", "allow"),
        ("http://a.com?u=http://b.net/", "a.com", "", None, "allow"),
        (f"://{'a.' * 50_000}net/", f"{'a.' * 50_000}net", "/", "net/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result = run_url_filter(spark, [row[0] for row in expected], queries.URL_RULES)
    assert_same_rows(
        collect_sorted_rows(result.select("url", "host", "path", "rule", "verdict")),
        expected,
    )


@pytest.mark.parametrize("rules_per_pass", [1000, 200])
def test_large_rule_set_matches_brute_force(spark, rules_per_pass):
    rng = random.Random(1)

    def generate_host_and_path(n_labels, n_segments):
        host = ".".join(rng.choices("abcde", k=n_labels))
        return host, "".join(f"/{name}" for name in rng.choices("xyz", k=n_segments))

    rule_keys = (
        generate_host_and_path(rng.randint(2, 4), rng.randint(0, 2)) for _ in range(400)
    )
    rules = {key: rng.choice(["allow", "block"]) for key in rule_keys}
    expected = []
    for host, path in (
        generate_host_and_path(rng.randint(1, 5), rng.randint(0, 3))
        for _ in range(2000)
    ):
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for (h, p), verdict in rules.items()
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(
            (
                f"http://{host}{path}",
                *max(matching_rules, default=(0, 0, None, "block"))[2:],
            )
        )
    urls = [row[0] for row in expected]
    rule_rows = [(*key, rules[key]) for key in rules]
    result = run_url_filter(
        spark, urls, rule_rows, default="block", rules_per_pass=rules_per_pass
    )
    assert_same_rows(
        collect_sorted_rows(result.select("url", "rule", "verdict")), expected
    )


def test_handles_conflicting_rules_nulls_and_empty_tables(spark):
    rules = [("A.com", None, "allow"), ("a.com", "", "block")]
    rules += [(None, "/", "block"), ("b", "", None)]
    result = run_url_filter(spark, ["x://a.com/1", "x://b/"], rules).select(
        "rule", "verdict"
    )
    assert collect_sorted_rows(result) == [("a.com", "block"), (None, "allow")]
    assert run_url_filter(spark, [], rules).collect() == []
    assert run_url_filter(spark, ["x://a.com/"], []).first().verdict == "allow"


def test_query_matches_sql_without_joins_or_python_udfs(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    assert not re.search("Join|Exchange|Python|Arrow", explain_plan(result))
    assert_matches_sql(result, queries.URL_VERDICTS_SQL, sample_dir, ["pages"])
