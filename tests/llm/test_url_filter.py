"""Tests for URL rules, including a comparison with brute-force matching."""

import random

from logscope.llm.queries import url_verdicts
from logscope.llm.sql_specs import URL_VERDICTS
from logscope.llm.url_filter import apply_url_rules
from tests.builders import collect_sorted_rows, table
from tests.compare import assert_tables_equal
from tests.llm.corpora import run_sql


def run_url_filter(spark, urls, rules, **options):
    pages = table(spark, list(enumerate(urls)), "page_id bigint, url string")
    rules = table(spark, rules, "host string, path string, verdict string")
    verdict_rows = collect_sorted_rows(
        apply_url_rules(pages, rules, **options), "page_id", "rule", "verdict"
    )
    return [row[1:] for row in verdict_rows]


def test_url_verdicts_match_sql_spec(spark, corpus):
    assert_tables_equal(
        url_verdicts(spark, corpus).toArrow(), run_sql(corpus, URL_VERDICTS)
    )


def test_nested_rules_propagate_across_range_partitions(spark, configure, as_if_huge):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(0)

    def generate_host_and_path(
        max_labels: int, max_path_length: int
    ) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(
            rng.choices("x/é", k=rng.randint(0, max_path_length))
        )

    rules = [
        (*generate_host_and_path(3, 5), rng.choice(["allow", "block"]))
        for _ in range(250)
    ]
    url_parts = [generate_host_and_path(4, 6) for _ in range(1_500)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(max(matching_rules)[2:] if matching_rules else (None, "ask"))
    assert (
        run_url_filter(
            spark, [f"http://{h}{p}" for h, p in url_parts], rules, default="ask"
        )
        == expected
    )


def test_tie_breaking_and_incomplete_rules(spark):
    rules = [
        ("b.c", "/", "allow"),
        ("c", "/xy", "block"),
        (None, "/", "block"),
        ("e", "/", None),
    ]
    rules += [("D", None, "allow"), ("d", "", "block")]
    verdicts = run_url_filter(spark, ["s://b.c/xy", "s://d", "s://e/", None], rules)
    assert verdicts == [
        ("b.c/", "allow"),
        ("d", "block"),
        (None, "allow"),
        (None, "allow"),
    ]


def test_default_verdict_applies_without_rules(spark):
    assert run_url_filter(spark, ["http://a.net/"], [], default="block") == [
        (None, "block")
    ]
