"""Jobs that apply each operator to a full table from a directory of ingested tables."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import (
    decontamination,
    html_extraction,
    markov,
    near_duplicates,
    piece_encoding,
    pii,
    pii_rules,
    quality,
    secret_scan,
    substring_dedup,
    url_filter,
)
from quotemill.llm.nearest_neighbours import find_nearest_neighbours
from quotemill.llm.piece_model import PieceModel
from quotemill.llm.spans import format_spans
from quotemill.llm.tables import read_table, row_key
from quotemill.llm.url_filter import ListedRule

PIECE_MODEL_FILE = "piece_bpe_32k.model"

URL_RULES = (
    ListedRule("allow", "org", "/"),
    ListedRule("block", "example.org", "/es/"),
    ListedRule("block", "example.org", "/en/1"),
    ListedRule("allow", "com", "/fr/"),
    ListedRule("block", "com", "/de/"),
)

# Below 0.5 because dropping a good document costs more than keeping a borderline one.
MIN_QUALITY = 0.3
N_FOLDS = 5

NEIGHBOURS, QUERY_STRIDE = 20, 20


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return html_extraction.extract_main_text(read_table(spark, sf_dir, "pages"))


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to its text."""
    return encode_and_verify(read_table(spark, sf_dir, "documents"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest of the base spans."""
    docs = read_table(spark, sf_dir, "documents")
    detections = pii.find_personal_data(docs, pii.train_span_classifier(docs))
    return _summarise_spans(detections, pii_rules.BASE_KINDS)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL. The listed rules supply the labels for mining more rules."""
    pages = read_table(spark, sf_dir, "pages")
    mined_rules = url_filter.mine_rules(url_filter.parse_urls(pages, URL_RULES))
    return url_filter.classify_urls(pages, URL_RULES, mined_rules).drop("url")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicates.find_duplicate_groups(
        read_table(spark, sf_dir, "documents")
    ).drop("row_key")


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, sf_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(queries, vectors, NEIGHBOURS)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    return quality.score_documents(
        docs, build_quality_model(spark, docs, sf_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest of the base spans."""
    docs = read_table(spark, sf_dir, "documents")
    detections = secret_scan.scan_secrets(docs, build_randomness_model(docs))
    return _summarise_spans(detections, secret_scan.BASE_KINDS)


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and report their sources."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_table(spark, sf_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        (F.col("n_removed_words") > 0).alias("has_repeats"),
        "n_removed_words",
        F.sort_array(F.array_distinct("passages.source_doc_id")).alias(
            "source_doc_ids"
        ),
        "passages",
        "text",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the benchmark items that each document contains."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.build_leak_report(docs, items)


JOBS = (
    page_texts,
    piece_ids,
    personal_data,
    url_verdicts,
    near_duplicate_groups,
    similar_vectors,
    quality_scores,
    secrets,
    texts_without_repeats,
    benchmark_leaks,
)


def build_quality_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> quality.QualityModel:
    """Train a quality model on ``docs`` and their labels, holding out one fold for evaluation."""
    train_labels = read_table(spark, sf_dir, "labels").where(~_is_held_out())
    return quality.train_quality_model(docs, train_labels)


def build_randomness_model(docs: DataFrame) -> markov.RandomnessModel:
    """Train a model that treats words in ``docs``, and identifiers made of them, as non-random."""
    return markov.train_randomness_model(markov.generate_labelled_samples(docs))


def encode_and_verify(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode each document and check that decoding restores its text.

    Returns ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``, the result of the check.
    Texts are compared by hash. The model defaults to the one in ``$TOKENIZER_DIR``.
    """
    model_path = model_path or os.path.join(
        os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE
    )
    model = PieceModel.load(model_path)
    decoded = piece_encoding.encode(docs, model, decoded=True)
    return decoded.select(
        "doc_id",
        "ids",
        F.coalesce(F.array_size("ids"), F.lit(0)).cast("bigint").alias("n_tokens"),
        (row_key(decoded) == decoded["row_key"]).alias("round_trip"),
    )


def _is_held_out() -> Column:
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS
    return F.coalesce(fold == 0, F.lit(False))


def _summarise_spans(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
