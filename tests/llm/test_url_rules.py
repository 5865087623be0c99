"""Test sweep-based URL rule matching against a brute-force check of every rule on every URL."""

import random
from collections import Counter

import pytest

from skyetl.llm.url_rules import ALLOW, BLOCK, apply_url_rules, build_rule_table
from skyetl.runtime import session_settings
from tests.llm.corpus import (
    assert_preserves_other_columns,
    assert_no_python_udfs_or_cross_joins,
    create_df,
    with_conflicting_columns,
)
from tests.llm.test_sharding import MULTI_PARTITION_CONF

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id long, url string"


def reference_verdict(host: str, path: str, rules: list[tuple]) -> tuple:
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_match = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == BLOCK),
        default=None,
    )
    return (
        (best_match[0] + best_match[1], best_match[2]) if best_match else (None, ALLOW)
    )


def test_nested_rules_match_reference_across_range_partitions(spark):
    rng = random.Random(3)

    def generate_address(max_depth: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, max_depth))
        )
        return host, "/" + "".join(rng.choices("ab/😀", k=rng.randint(0, max_depth)))

    rules = [(*generate_address(3), rng.choice([ALLOW, BLOCK])) for _ in range(150)] + [
        ("b.b", "", BLOCK)
    ]
    # Use more nesting levels than fit in a single machine word of the stack.
    rules += [
        ("deep", "/" + "x" * length, [ALLOW, BLOCK][length % 2])
        for length in range(150)
    ]
    addresses = [generate_address(5) for _ in range(1500)] + [
        ("deep", "/" + "x" * length + "y") for length in range(160)
    ]
    addresses += [("a.b", "/a")] * 800 + [("b.b", ""), ("a", "")]

    pages_df = create_df(
        spark,
        [(0, f"http://{host}{path}?a/b") for host, path in addresses],
        PAGES_SCHEMA,
    )
    with session_settings(spark, MULTI_PARTITION_CONF):
        verdicts_df = apply_url_rules(pages_df, create_df(spark, rules, RULES_SCHEMA))
    assert_no_python_udfs_or_cross_joins(verdicts_df)
    actual = Counter(
        tuple(row)
        for row in verdicts_df.select("host", "path", "rule", "verdict").collect()
    )
    assert actual == Counter(
        (host, path, *reference_verdict(host, path, rules)) for host, path in addresses
    )


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/ads/" + "x" * 200_000
    expected = {
        None: ("", "", None, BLOCK),
        "example.org/ads/": ("", "", None, BLOCK),
        "HTTP://WWW.Example.ORG/ads/1#/": (
            "www.example.org",
            "/ads/1",
            "example.org/ads/",
            BLOCK,
        ),
        "http://example.org/Ads/": ("example.org", "/Ads/", "org", ALLOW),
        "http://badexample.org/ads/": ("badexample.org", "/ads/", "org", ALLOW),
        "http://É.org?to=http://example.org/ads/": ("É.org", "", "org", ALLOW),
        "http://org.example/": ("org.example", "/", None, BLOCK),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/ads/",
            BLOCK,
        ),
    }
    rules = [
        ("ORG", None, ALLOW),
        ("example.org", "/ads/", ALLOW),
        ("example.org", "/ads/", BLOCK),
    ]
    rules += [(None, "/", ALLOW), ("example", "/", None), ("example", "/", "maybe")]
    pages_df = with_conflicting_columns(
        create_df(spark, [(None, url) for url in expected], PAGES_SCHEMA)
    )
    verdicts_df = apply_url_rules(
        pages_df,
        with_conflicting_columns(create_df(spark, rules, RULES_SCHEMA)),
        default=BLOCK,
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in verdicts_df.collect()
    } == expected
    assert_preserves_other_columns(verdicts_df, "host", "path", "verdict")


def test_default_verdict_applies_without_rules(spark):
    pages_df = create_df(spark, [(1, "http://example.org/")], PAGES_SCHEMA)
    assert [
        (row.rule, row.verdict)
        for row in apply_url_rules(pages_df, build_rule_table(spark, {})).collect()
    ] == [(None, ALLOW)]
    with pytest.raises(ValueError, match="default verdict"):
        apply_url_rules(pages_df, build_rule_table(spark, {}), default="maybe")
