"""Read the landed corpus tables, and identify and filter ``documents`` rows by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.joins import broadcast_if_small, skew_join
from quotemill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

# A broadcast table of this many 64-bit keys takes about 32 MB.
MAX_BROADCAST_KEYS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landed table and conform it to its declared schema, preserving vector precision."""
    df = spark.read.parquet(table_path(folder, name))
    actual_types = dict(df.dtypes)
    declared_types = dict(map(str.split, SCHEMAS[name].split(",")))
    return df.select(
        [
            (
                df[column]
                if actual_types[column] == "array<double>"
                else df[column].cast(dtype)
            )
            for column, dtype in declared_types.items()
        ]
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows. With full texts it uses hundreds of megabytes of off-heap
    memory per task. The setting must persist after the call, because results are evaluated lazily.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def row_key(docs: DataFrame) -> Column:
    """Hash ``doc_id`` and ``text`` into a key that identifies a row even if ids are duplicated."""
    return F.xxhash64(docs["doc_id"].cast("bigint"), docs["text"].cast("string"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``row_key`` and ``text`` to avoid conflicts with other columns."""
    use_small_batches(docs.sparkSession)
    return docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        row_key(docs).alias("row_key"),
        docs["text"].cast("string").alias("text"),
    )


def filter_by_keys(
    df: DataFrame, key: Column, keys: DataFrame, keep: bool
) -> DataFrame:
    """Keep or drop the rows whose ``key`` appears in the single-column DataFrame ``keys``.

    The keys are counted first and broadcast if few enough, which avoids shuffling the rows and
    their texts.
    """
    lookup = broadcast_if_small(keys.toDF("key"), MAX_BROADCAST_KEYS)
    return df.join(lookup, key == lookup["key"], "left_semi" if keep else "left_anti")


def split_by_lookup(texts: DataFrame, lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``texts`` by ``row_key`` into unmatched rows and matched rows joined to ``lookup``.

    Unlike a left join, this shuffles only the matched rows, as long as the keys can be broadcast.
    """
    keys = broadcast_if_small(lookup.select("row_key"), MAX_BROADCAST_KEYS)
    unmatched, matched = (
        texts.join(keys, "row_key", how) for how in ("left_anti", "left_semi")
    )
    return unmatched, skew_join(matched, lookup, ["row_key"])
