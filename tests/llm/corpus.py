"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.llm.tables import SCHEMAS

# Column names the operators use internally, which could collide with input columns.
CLASHING_NAMES = (
    "row_key key node group count score spans ids words word passages label kept component_id "
    "verdict host path rule tokens block shard length token phrase item_id containment"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: int, length: int) -> list[str]:
    """Generate synthetic words. Sequences from different seeds share no shingles."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ré vo ün pa di go".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(length)]


def mutate_words(words: list[str], num_changes: int, seed: int) -> list[str]:
    """Return a copy with ``num_changes`` randomly chosen words replaced by unique tokens."""
    positions = set(random.Random(seed).sample(range(len(words)), num_changes))
    return [f"x{seed}y{i}" if i in positions else word for i, word in enumerate(words)]


def words_of(text: str | None) -> list[str]:
    """Tokenise text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct word shingles. Non-empty text under ``width`` words is one shingle."""
    words = words_of(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(_to_arrow_table(rows, schema), schema).repartition(3)
    extra_cols = {
        name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns
    }
    return df.withColumns(extra_cols)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs using :func:`make_df`."""
    return make_df(spark, rows, "doc_id bigint, text string")


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables, leaving omitted ones empty. Requires an active SparkSession."""
    for name, schema in SCHEMAS.items():
        parquet.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
