"""Test predefined and mined URL rules against brute-force enumeration."""

import random
import re
from collections import Counter
from itertools import combinations

from quotemill.llm import jobs
from quotemill.llm.url_filter import (
    MiningSettings,
    classify_urls,
    mine_rules,
    parse_urls,
)
from tests.llm.corpus import make_df
from tests.support import read_rows, physical_plan, collect_rows

PAGE_SCHEMA = "page_id bigint, url string"


def tokenize_url(url: str) -> set[str]:
    host, path = re.match("https://([^/]*)(.*)", url).groups()
    parts = {"host": host, "path": path}
    return {
        f"{name}:{word}"
        for name in parts
        for word in re.findall("[a-z]+|[0-9]+", parts[name])
    }


def generate_labelled_url(rng: random.Random) -> tuple[str, str]:
    """Return a URL and verdict, blocking gambling but not gambling news, with 2% label noise."""
    words = rng.sample(["free", "casino", "news", "shop", "blog"], 2)
    url = f"https://{'-'.join(words)}.test/{rng.choice(['a', 'b'])}/{rng.randrange(10**6)}"
    is_blocked = ("casino" in words and "news" not in words) != (rng.random() < 0.02)
    return url, "block" if is_blocked else "allow"


def test_longest_predefined_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://example.org?x=/es/": ("example.org", "", None, None),
        "x://com/de/\nhttp://a.org/": (
            "com",
            "/de/\nhttp://a.org/",
            "com/de/",
            "block",
        ),
        "://É.com:80/de/": ("É.com:80", "/de/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    parsed_df = parse_urls(
        make_df(spark, enumerate(expected), PAGE_SCHEMA), jobs.URL_RULES
    )
    assert {row[1]: row[2:] for row in parsed_df.collect()} == expected


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark):
    rng = random.Random(3)
    labelled, unseen = (
        [generate_labelled_url(rng) for _ in range(n)] for n in (1_000, 300)
    )
    itemset_counts, rule_counts = Counter(), Counter()
    for url, verdict in labelled:
        for size in (1, 2, 3):
            itemset_counts.update(combinations(sorted(tokenize_url(url)), size))
            rule_counts.update(
                (tokens, verdict)
                for tokens in combinations(sorted(tokenize_url(url)), size)
            )
    rules = sorted(
        (-count / itemset_counts[tokens], -count / 1_000, len(tokens), tokens, verdict)
        for (tokens, verdict), count in rule_counts.items()
        if count >= 50 and count / itemset_counts[tokens] >= 0.9
    )

    edge_cases = [*[labelled[0]] * 500, (None, "block"), ("https://x.test/", None)]
    mined_df = mine_rules(
        make_df(spark, labelled + edge_cases, "url string, verdict string"),
        MiningSettings(0.05),
    )
    assert rules == sorted(
        (-row.confidence, -row.support, len(row.tokens), tuple(row.tokens), row.verdict)
        for row in mined_df.collect()
    )

    long_url = "https://free-casino.test/" + "/".join(map(str, range(20_000)))
    pages = [
        *enumerate(url for url, _ in unseen),
        (None, None),
        (1, ""),
        (2, long_url),
        (2, long_url),
    ]
    result = collect_rows(
        classify_urls(make_df(spark, pages, PAGE_SCHEMA), [], mined_df)
    )
    predictions = {row["url"]: (row["mined_rule"], row["verdict"]) for row in result}
    assert len(result) == len(pages) and predictions[None] == predictions[""] == (
        None,
        "allow",
    )
    assert predictions[long_url][1] == "block"
    for url, _ in unseen:
        matching_rules = [
            (" ".join(rule[3]), rule[4])
            for rule in rules
            if tokenize_url(url) >= set(rule[3])
        ]
        assert predictions[url] == [*matching_rules, (None, "allow")][0]
    assert sum(predictions[url][1] == verdict for url, verdict in unseen) >= 0.95 * len(
        unseen
    )


def test_learns_predictive_token_at_end_of_long_url(spark):
    def make_url(index: int, suffix: str) -> str:
        return f"https://a.test/{'/'.join(str(100 * index + part) for part in range(30))}/{suffix}"

    suffixes = [("casino", "block"), ("recipes", "allow")] * 20
    labelled = [
        (make_url(index, suffix), verdict)
        for index, (suffix, verdict) in enumerate(suffixes)
    ]
    mined_df = mine_rules(
        make_df(spark, labelled, "url string, verdict string"), MiningSettings(0.1)
    )
    rules = {
        (*row.tokens, row.verdict)
        for row in mined_df.where("size(tokens) = 1").collect()
    }
    assert rules == {("path:casino", "block"), ("path:recipes", "allow")}


def test_mines_long_templated_urls_without_truncation(spark):
    template = "/".join("abcdefghijklmnop")
    # "poker" reaches minimum support only if its long and short URLs are counted together.
    paths = [(f"{template}/casino", "block"), (f"{template}/recipes", "allow")] * 6
    paths += [(f"{template}/poker", "block"), ("poker", "block")] * 3 + [
        ("news", "allow")
    ] * 6
    labelled = [
        (f"https://a.test/{path}/{n}", verdict)
        for n, (path, verdict) in enumerate(paths)
    ]
    itemset_counts, rule_counts = Counter(), Counter()
    for url, verdict in labelled:
        for size in (1, 2, 3):
            itemset_counts.update(combinations(sorted(tokenize_url(url)), size))
            rule_counts.update(
                (tokens, verdict)
                for tokens in combinations(sorted(tokenize_url(url)), size)
            )
    mined_df = mine_rules(
        make_df(spark, labelled, "url string, verdict string"), MiningSettings(0.25)
    )
    assert sorted(
        (tuple(row.tokens), *row[1:4]) for row in mined_df.collect()
    ) == sorted(
        (tokens, verdict, count / itemset_counts[tokens], count / 24)
        for (tokens, verdict), count in rule_counts.items()
        if count >= 6 and count / itemset_counts[tokens] >= 0.9
    )


def test_classifies_all_sample_pages_without_python_udfs(spark, sample):
    result_df = jobs.url_verdicts(spark, sample)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
    rows = collect_rows(result_df)
    assert len(rows) == len(read_rows(sample, "pages"))
    assert {row["verdict"] for row in rows if row["rule"] is None} == {"allow", "block"}
    assert not any(row["rule"] and row["mined_rule"] for row in rows)
