"""Test URL rule precedence and that the token index misses no matching rule. All URLs are synthetic."""

import random
import re

import pandas as pd
import pytest

from patronage.llm.url_rules import index_rules, apply_url_rules
from patronage.operators.rules import DataCheckError
from tests.llm.support import documents, sort_rows, collect_sorted_rows


def pages(spark, rows):
    return documents(spark, rows, clashing=["host", "verdict"]).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def rules(spark, actions):
    return spark.createDataFrame(
        pd.DataFrame({"pattern": list(actions), "action": list(actions.values())})
    )


def test_matches_hosts_subdomains_paths_and_edge_cases(spark):
    actions = {
        "net/": "block",
        "example.net/en/": "allow",
        "*^ads^*": "block",
        None: "block",
    }
    cases = [
        (
            1,
            "https://WWW.Example.NET/en/A?x=/de/#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        (2, "http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        (3, "http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        (4, "http://example.net?to=http://a.net/", "example.net", "", None, "allow"),
        (5, "http://É.org/example.net/en/", "É.org", "/example.net/en/", None, "allow"),
        (6, "http://my-ads.test", "my-ads.test", "", "*^ads^*", "block"),
        (6, "http://roads.test/ads/", "roads.test", "/ads/", None, "allow"),
        (
            None,
            "://net/" + "a\n" * 100_000,
            "net",
            "/" + "a\n" * 100_000,
            "net/",
            "block",
        ),
        *[(7, url, "", "", None, "allow") for url in (None, None, "", "example.net/")],
    ]
    result_df = apply_url_rules(
        pages(spark, [case[:2] for case in cases]), rules(spark, actions)
    )
    assert collect_sorted_rows(result_df.drop("priority")) == sort_rows(
        (case[0], *case[2:]) for case in cases
    )


def test_indexed_rules_match_brute_force(spark):
    rng = random.Random(0)

    def random_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    def to_regex(pattern):
        return re.escape(pattern).replace(r"\*", ".*").replace(r"\^", r"(?!(?<=\w)\w)")

    host_parts = ["a", "b", "ab", ".", "-"]
    path_parts = ["a", "B", "1", "/", ".", "("]
    patterns = [
        (
            random_string([*host_parts, "*", "^"], 4),
            "/" + random_string([*path_parts, "*", "^", ""], 3),
        )
        for _ in range(300)
    ]
    actions = {host + path: rng.choice(["allow", "block"]) for host, path in patterns}
    urls = [
        (random_string(host_parts, 5), "/" + random_string(path_parts, 5))
        for _ in range(400)
    ]
    expected = []
    compiled = [
        (h + p, re.compile(rf"(.*\.)?{to_regex(h)}"), re.compile(to_regex(p)))
        for h, p in patterns
    ]
    for page_id, (host, path) in enumerate(urls):
        matches = [
            (len(pattern), actions[pattern], pattern)
            for pattern, h, p in compiled
            if h.fullmatch(host) and p.match(path)
        ]
        expected.append((page_id, *max(matches, default=(0, "allow", None))[1:]))
    result_df = apply_url_rules(
        pages(spark, enumerate(f"x://{host}{path}" for host, path in urls)),
        rules(spark, actions),
    )
    assert collect_sorted_rows(result_df, "page_id", "verdict", "rule") == sort_rows(
        expected
    )
    assert len({rule for _, _, rule in expected}) > 30


def test_rule_is_indexed_by_rarest_required_token(spark):
    urls_df = spark.range(50).selectExpr(
        "if(id < 2, 'rare.test', 'usual.test') AS host", "'/en/' || id AS path"
    )
    index_df = index_rules(
        rules(
            spark, dict.fromkeys(["rare.test/en/", "test/de/unsure", "*x*"], "block")
        ),
        urls_df,
    )
    assert dict(collect_sorted_rows(index_df, "pattern", "token")) == {
        "rare.test/en/": "rare",
        "test/de/unsure": "/de",
        "*x*": "",
    }


def test_handles_empty_input_and_rejects_unknown_action(spark):
    assert (
        apply_url_rules(pages(spark, []), rules(spark, {"net/": "block"})).count() == 0
    )
    with pytest.raises(DataCheckError):
        apply_url_rules(pages(spark, []), rules(spark, {"net/": "maybe"}))
