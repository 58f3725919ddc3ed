"""Filter URLs using allowlist/blocklist rules and association rules mined from labels.

Follows Liu, Hsu and Ma, "Integrating classification and association rule mining" (1998).
FP-growth finds sets of URL tokens that frequently occur with a verdict. Itemsets with enough
support and confidence become rules, and the highest-ranked matching rule determines the verdict.
Everything is DataFrame code or MLlib; no Python runs on executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import broadcast_if_small, skew_join
from quotemill.session import materialise

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_VERDICT_PREFIX = "verdict:"


class ListedRule(NamedTuple):
    """A verdict for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MiningSettings:
    """Support, confidence and size thresholds for association rule mining.

    Tokens are counted over whole URLs, and those below ``min_support`` are dropped. FP-growth
    enumerates every subset of a frequent itemset, so if a labelled URL still has more than
    ``tokens_per_url`` tokens, its itemsets are counted directly. Both methods give the same rules.
    """

    min_support: float = 0.01
    min_confidence: float = 0.9
    tokens_per_rule: int = 3
    tokens_per_url: int = 12


def parse_urls(pages: DataFrame, listed_rules: Sequence[ListedRule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, and the matching ``rule`` and ``verdict``.

    The longest matching rule applies, with ties broken by list order. A null URL, or one without
    ``://``, has an empty host and path.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(listed_rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return pages.select(
        "page_id",
        "url",
        _extract_host(pages["url"]).alias("host"),
        _extract_url_part(pages["url"], 2).alias("path"),
    ).withColumns({"rule": best_match[0], "verdict": best_match[1]})


def mine_rules(
    labelled: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine rules ``(tokens, verdict, confidence, support, anchor)`` from ``(url, verdict)`` rows.

    Duplicate rows and rows containing nulls are dropped. A rule's ``anchor`` is its least frequent
    token, used as its key in the inverted index.
    """
    labelled = labelled.select("url", "verdict").dropna().distinct()
    labelled = materialise(
        labelled.select(tokenise_url(F.col("url")).alias("tokens"), "verdict")
    )
    n_urls = labelled.count()
    frequent_tokens = _find_frequent_tokens(labelled, settings.min_support * n_urls)
    labelled = labelled.withColumn(
        "tokens", F.filter("tokens", lambda x: x.isin(frequent_tokens))
    )
    labelled = labelled.withColumn(
        "is_long", F.size("tokens") > settings.tokens_per_url
    )
    items = F.array_append("tokens", F.concat(F.lit(_VERDICT_PREFIX), "verdict"))
    # Keep long URLs as empty baskets so that support is still relative to all URLs.
    baskets = labelled.select(
        F.when(F.col("is_long"), F.array()).otherwise(items).alias("items")
    )
    model = FPGrowth(minSupport=settings.min_support).fit(baskets)

    def is_verdict(item: Column) -> Column:
        return item.startswith(_VERDICT_PREFIX)

    verdict = F.replace(F.get(F.filter("items", is_verdict), 0), F.lit(_VERDICT_PREFIX))
    itemsets = materialise(
        model.freqItemsets.select(
            F.sort_array(F.filter("items", lambda item: ~is_verdict(item))).alias(
                "tokens"
            ),
            verdict.alias("verdict"),
            "freq",
        ).where(F.size("tokens").between(1, settings.tokens_per_rule))
    )
    if not labelled.where("is_long").isEmpty():
        long_url_itemsets = _count_long_url_itemsets(labelled, settings.tokens_per_rule)
        itemsets = itemsets.unionByName(
            long_url_itemsets.where(F.col("freq") >= settings.min_support * n_urls)
        )
        itemsets = itemsets.groupBy("tokens", "verdict").agg(
            F.max("freq").alias("freq")
        )
        itemsets = materialise(itemsets)
    antecedent_counts = itemsets.where("verdict IS NULL").select(
        "tokens", F.col("freq").alias("fits")
    )
    token_counts = antecedent_counts.where(F.size("tokens") == 1).select(
        F.col("tokens")[0], "fits"
    )
    return (
        itemsets.where("verdict IS NOT NULL")
        .join(antecedent_counts, "tokens")
        .select(
            "tokens",
            "verdict",
            (F.col("freq") / F.col("fits")).alias("confidence"),
            F.try_divide("freq", F.lit(n_urls)).alias("support"),
            F.explode("tokens").alias("token"),
        )
        .where(F.col("confidence") >= settings.min_confidence)
        .join(token_counts.toDF("token", "uses"), "token")
        .groupBy("tokens", "verdict", "confidence", "support")
        .agg(F.min(F.struct("uses", "token"))["token"].alias("anchor"))
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: DataFrame,
    default: str = "allow",
) -> DataFrame:
    """Classify each URL, returning the :func:`parse_urls` columns and any ``mined_rule`` applied.

    Listed rules take precedence. Mined rules are ranked by highest confidence, highest support,
    fewest tokens, then lexicographic token order. If no rule matches, as for a null or empty URL,
    ``default`` applies. Long URLs are not truncated. Null ids and duplicate rows pass through.
    Other columns are ignored, and empty input produces empty output.
    """
    mined_rules = materialise(mined_rules)
    # Rules contain only frequent tokens, so this collects at most mean tokens per URL / min_support.
    vocabulary = [
        row[0] for row in mined_rules.select(F.explode("tokens")).distinct().collect()
    ]
    known_tokens = F.filter(
        tokenise_url(F.col("url")), lambda token: token.isin(vocabulary)
    )
    parsed = parse_urls(pages, listed_rules).withColumn(
        "known", F.when(F.isnull("rule"), known_tokens)
    )

    # Deduplicate so that URLs differing only in out-of-vocabulary tokens are matched once.
    precedence = (
        -F.col("confidence"),
        -F.col("support"),
        F.size("tokens"),
        "tokens",
        "verdict",
    )
    best_matches = (
        parsed.select("known")
        .distinct()
        .withColumn("anchor", F.explode("known"))
        .join(broadcast_if_small(mined_rules), "anchor")
        .where(F.size(F.array_except("tokens", "known")) == 0)
        .groupBy("known")
        .agg(F.min(F.struct(*precedence)).alias("best"))
    )
    return skew_join(parsed, best_matches, ["known"], "left").select(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "best.verdict", F.lit(default)).alias("verdict"),
        F.array_join("best.tokens", " ").alias("mined_rule"),
    )


def tokenise_url(url: Column) -> Column:
    """Return the distinct words and numbers in a URL's host, path and query, prefixed by part."""

    def tokenise_part(name: str, part: Column) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(r"\p{L}+|\p{N}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    parts = {
        "host": _extract_url_part(url, 1),
        "path": _extract_url_part(url, 2),
        "query": _extract_url_part(url, 3),
    }
    return F.array_distinct(
        F.concat(*(tokenise_part(name, part) for name, part in parts.items()))
    )


def _find_frequent_tokens(urls: DataFrame, min_count: float) -> list[str]:
    """Collect tokens that occur in at least ``min_count`` URLs.

    At support ``s``, the result size is at most ``1 / s`` times the mean token count per URL.
    """
    token_counts = (
        urls.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    return [
        row["token"]
        for row in token_counts.where(F.col("count") >= min_count).collect()
    ]


def _count_long_url_itemsets(urls: DataFrame, max_tokens: int) -> DataFrame:
    """Return the itemsets (``tokens``) found in any long URL, with their ``freq`` across all URLs.

    Each itemset is counted per ``verdict``; the row with a null verdict holds the total.
    """
    itemsets = (
        urls.groupBy(F.sort_array("tokens").alias("rest"), "verdict", "is_long")
        .count()
        .withColumn("tokens", F.array().cast("array<string>"))
    )
    itemsets_by_size = []
    for _ in range(max_tokens):
        itemsets = itemsets.select(
            "*", F.posexplode("rest").alias("place", "token")
        ).select(
            F.array_append("tokens", F.col("token")).alias("tokens"),
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
            "verdict",
            "is_long",
            "count",
        )
        itemsets_by_size.append(itemsets.drop("rest"))
    return (
        reduce(DataFrame.union, itemsets_by_size)
        .withColumn("verdict", F.explode(F.array("verdict", F.lit(None))))
        .groupBy("tokens", "verdict")
        .agg(F.sum("count").alias("freq"), F.bool_or("is_long").alias("in_long"))
        .where("in_long")
        .drop("in_long")
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _extract_host(url: Column) -> Column:
    return F.translate(_extract_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())
