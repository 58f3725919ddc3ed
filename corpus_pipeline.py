"""Five-stage pipeline that turns raw documents into training tokens using ``quotemill.llm``.

Each stage reads the previous stage's Parquet output, so losing an executor requires recomputing
at most one stage.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import decontamination, jobs, near_duplicates, quality, secret_scan
from quotemill.llm.tables import read_table
from quotemill.session import workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including null and blank texts.

    If there are no labels, all other texts are kept. IDs, duplicate rows and other columns do not
    affect the filter.
    """
    model = jobs.build_quality_model(spark, docs, sf_dir)
    return docs.where(quality.quality_score(docs, model) >= jobs.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest ID in each near-duplicate cluster.

    Null and blank texts are not clustered and are kept. Rows with a null ID are dropped. Other
    columns pass through unchanged.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and blank texts are kept. IDs, duplicate rows and other columns do not affect the filter.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``.

    All rows are kept, null texts remain null, and other columns pass through unchanged.
    """
    redacted_df = secret_scan.redact_secrets(docs, jobs.build_randomness_model(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids``, ``n_tokens`` and ``round_trip`` for each row.

    ``ids`` is null for a null text and empty for an empty text. Other columns are ignored.
    """
    return jobs.encode_and_verify(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage reads texts in full and returns no rows for empty input.
    """
    run_dir = f"{workspace(spark, 'corpus_pipeline')}/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{run_dir}/{name}")
    return docs
