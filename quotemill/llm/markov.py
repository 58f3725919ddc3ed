"""Distinguish random strings from ordinary identifiers using two character-level Markov chains.

Spark counts the transitions of both chains from labelled samples. The log-likelihood ratios of all
character bigrams form a fixed-size lookup table, which is embedded in the scoring expression as a
literal. No Python runs on executors.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.evaluation import evaluate_once

# The hexadecimal, Base32 and both Base64 alphabets, grouped into classes that behave alike.
CHARACTER_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    string.digits,
    "+",
    "/_-",
)
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# Words that are common in source code, regardless of the language of the corpus.
CODE_WORDS = (
    "abstract access account adapter application authentication backup buffer builder cache "
    "callback client column command component configuration connection context controller count "
    "create current customer database default delete development directory display document "
    "download element environment error event exception factory file filter format function get "
    "group handler header helper image implementation index input instance item java json key "
    "length library listener load local manager mapping maximum message method module name network "
    "number object option output package page parameter password path payment policy pool process "
    "project property provider public query queue request response result retry server service "
    "session settings size source status storage stream string system table template test thread "
    "timeout token type update user utils validate value version view window worker write your"
).split()

_FIRST_CODE = ord("+")
_N_CODES = ord("z") - _FIRST_CODE + 1
_CLASS_BY_CHARACTER = {
    char: char_class for char_class in CHARACTER_CLASSES for char in char_class
}

# Interpolation weight of the class-level estimate in each transition probability.
_CLASS_SMOOTHING_WEIGHT = 0.3


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each character bigram."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a ``TOKEN_CHARACTER`` token; positive means random."""
        table = F.split(F.lit(",".join(f"{x:.3f}" for x in self.log_ratios)), ",")
        table = table.cast("array<double>")
        return F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, index: acc + table[index],
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on all ``(token, is_random)`` rows.

    Rows containing a null are skipped, as are bigrams with a character outside ``TOKEN_CHARACTER``.
    With no samples the chains are identical and every token scores zero.
    """
    valid_tokens = F.regexp_extract_all("token", F.lit(f"{TOKEN_CHARACTER}+"), 0)
    bigram_counts = (
        samples.select("is_random", F.explode(valid_tokens).alias("token"))
        .select(
            "is_random", F.explode(_transition_indices(F.col("token"))).alias("pair")
        )
        .where("is_random IS NOT NULL")
        .groupBy("is_random", "pair")
        .count()
        .collect()
    )
    characters = [chr(_FIRST_CODE + code) for code in range(_N_CODES)]
    bigrams = [(first, second) for first in characters for second in characters]
    ordinary_logp, random_logp = (
        _log_probabilities(
            {bigrams[i]: n for label, i, n in bigram_counts if label == is_random}
        )
        for is_random in (False, True)
    )
    return RandomnessModel(
        tuple(
            random_logp.get(bigram, 0) - ordinary_logp.get(bigram, 0)
            for bigram in bigrams
        )
    )


def generate_labelled_samples(
    docs: DataFrame, max_texts: int = 1_000, max_phrases: int = 20_000
) -> DataFrame:
    """Generate synthetic ``(token, is_random)`` rows for a corpus that has no labelled tokens.

    Up to ``max_phrases`` phrases are sampled by hash from up to ``max_texts`` distinct texts.
    Each is mixed with common source-code words and formatted in several identifier styles. The
    random samples are the phrases' digests, in the encodings typically used for keys.
    """
    is_sampled = F.pmod(F.xxhash64("text"), F.lit(docs.count() // max_texts + 1)) == 0
    texts = (
        docs.select("text").where(is_sampled).distinct().orderBy(F.hash("text"), "text")
    )
    matches = F.regexp_extract_all(
        "text", F.lit(r"\b[A-Za-z]{1,40} [A-Za-z]{1,40}\b"), 0
    )
    phrases = (
        texts.limit(max_texts).select(F.explode(matches).alias("phrase")).distinct()
    )
    phrases = phrases.orderBy(F.hash("phrase"), "phrase").limit(max_phrases)
    phrases = phrases.repartition(docs.sparkSession.sparkContext.defaultParallelism)

    def hash_bucket(seed: int, n_buckets: int) -> Column:
        return F.pmod(F.hash("phrase", F.lit(seed)), F.lit(n_buckets))

    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    code_words = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    code_phrase = F.concat_ws(
        " ", *(code_words[hash_bucket(seed, len(CODE_WORDS))] for seed in range(3))
    )
    mixed_phrase = F.concat_ws(" ", F.lower("phrase"), code_phrase)
    ordinary_tokens = [
        join_words(F.col("phrase"), ""),
        join_words(mixed_phrase, ""),
        join_words(F.initcap(mixed_phrase), ""),
        join_words(F.upper(mixed_phrase), "_"),
        F.replace(
            mixed_phrase,
            F.lit(" "),
            F.lit("_-/").substr(hash_bucket(3, 3) + 1, F.lit(1)),
        ),
        F.concat(join_words(F.initcap(code_phrase), ""), hash_bucket(4, 2_100)),
        F.concat_ws(
            "_",
            join_words(code_phrase, "-"),
            F.concat(F.lit("v"), hash_bucket(5, 10)),
            hash_bucket(6, 10**6),
        ),
    ]
    digest = F.sha2("phrase", 256)
    base64 = F.rtrim(F.translate(F.base64(F.unhex(digest)), "=", " "))
    alnum = F.translate(base64, "+/", "")
    random_tokens = [
        digest,
        F.upper(digest),
        F.upper(alnum),
        F.lower(alnum),
        alnum,
        base64,
    ]
    random_tokens.append(F.translate(base64, "+/", "-_"))
    samples = [
        F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))
        for is_random, tokens in ((False, ordinary_tokens), (True, random_tokens))
        for token in tokens
    ]
    return phrases.select(F.inline(F.array(*samples)))


def _transition_indices(token: Column) -> Column:
    """Return the lookup table index of each character bigram in ``token``."""

    def index_bigrams(codes: Column) -> Column:
        return F.transform(
            F.slice(codes, 2, F.size(codes)), lambda x, i: codes[i] * _N_CODES + x
        )

    return evaluate_once(
        F.transform(F.split(token, ""), lambda c: F.ascii(c) - _FIRST_CODE),
        index_bigrams,
    )


def _log_probabilities(
    counts: dict[tuple[str, str], int],
) -> dict[tuple[str, str], float]:
    """Return smoothed transition log probabilities. Unseen bigrams back off to their classes."""
    char_totals = Counter()
    class_pair_counts = Counter()
    class_totals = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_pair_counts[
            _CLASS_BY_CHARACTER[first], _CLASS_BY_CHARACTER[second]
        ] += count
        class_totals[_CLASS_BY_CHARACTER[first]] += count

    def probability(first: str, second: str) -> float:
        source_class = _CLASS_BY_CHARACTER[first]
        target_class = _CLASS_BY_CHARACTER[second]
        smoothed_total = class_totals[source_class] + len(CHARACTER_CLASSES)
        class_prob = (
            class_pair_counts[source_class, target_class] + 1
        ) / smoothed_total
        backoff_prob = class_prob / len(target_class)
        char_prob = (counts.get((first, second), 0) + backoff_prob) / (
            char_totals[first] + 1
        )
        return (
            _CLASS_SMOOTHING_WEIGHT * backoff_prob
            + (1 - _CLASS_SMOOTHING_WEIGHT) * char_prob
        )

    return {
        (a, b): math.log(probability(a, b))
        for a in _CLASS_BY_CHARACTER
        for b in _CLASS_BY_CHARACTER
    }
