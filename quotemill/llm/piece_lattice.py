"""Subword tokenisation in pure Spark SQL, using joins and Viterbi decoding.

Every substring of a word that is in the vocabulary is an edge of the word's lattice, and the
segmentation is the minimum-cost path. In a unigram model, path cost is the sum of negated scores.

BPE is usually implemented as a greedy loop, but it is also a shortest-path problem. Define a path's
cost as the sorted list of all merges that build its pieces, and compare costs lexicographically.
The greedy loop always applies the best available merge, so its list is the minimum. The same
aggregation therefore reproduces the SentencePiece library's ids for both model types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.evaluation import evaluate_once
from quotemill.llm.piece_model import MERGE_POSITION_SCALE, PieceModel

# Sentinel that terminates each merge list, so that a longer list sorts before its own prefix.
_NO_MERGE = 2**63 - 1

# Larger vocabularies would overflow a merge's bit fields. This also bounds the broadcast size.
MAX_PIECES = 1 << 20

# The lattices of this many words take about 100 MB.
WORDS_PER_TASK = 25_000


def segment_words(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece ``ids`` to ``(word, count)`` rows of distinct, non-empty words.

    Out-of-vocabulary characters fall back to their UTF-8 bytes. The words are counted and
    repartitioned up front, so that the much larger edge data is neither shuffled nor spilled.
    """
    num_partitions = max(
        words_df.count() // WORDS_PER_TASK,
        words_df.sparkSession.sparkContext.defaultParallelism,
    )
    edges = F.sort_array(F.collect_list(F.struct("end", "start", "id", "cost")))
    return (
        _build_lattice_edges(
            words_df.repartition(num_partitions, "word").sortWithinPartitions("word"),
            model,
        )
        .groupBy("word", "count")
        .agg(edges.alias("edges"))
        .select(
            "word",
            "count",
            _find_min_cost_path(F.col("edges"), model.by_merges).alias("path"),
        )
        .select(
            "word",
            "count",
            _apply_byte_fallback(F.col("path"), model.first_byte_id).alias("ids"),
        )
    )


def _build_lattice_edges(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return one row per lattice edge. An unknown character's ``id`` is its negated position."""
    if len(model.pieces) > MAX_PIECES:
        raise ValueError(f"A model may have at most {MAX_PIECES} pieces")
    pieces_df = words_df.sparkSession.createDataFrame(model.table().drop_null())
    start, end = F.col("start"), F.col("end")
    min_start = F.greatest(end - max(map(len, model.pieces)), F.lit(0))
    fallback_cost = (
        F.array().cast("array<bigint>")
        if model.by_merges
        else F.lit(unknown_cost(model))
    )
    return (
        words_df.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn("start", F.explode(F.sequence(min_start, end - 1)))
        .withColumn("piece", F.col("word").substr(start + 1, end - start))
        .join(F.broadcast(pieces_df), "piece", "left")
        .where(F.col("id").isNotNull() | (end == start + 1))
        .withColumns(
            {"id": F.coalesce("id", -end), "cost": F.coalesce("cost", fallback_cost)}
        )
    )


def unknown_cost(model: PieceModel) -> float:
    """Return an unknown character's cost. SentencePiece scores it 10 below the rarest piece."""
    return 10.0 - min(score for _, score in model.pieces.values())


def _find_min_cost_path(edges: Column, is_bpe: bool) -> Column:
    """Return the piece ids on a word's minimum-cost path. ``edges`` must be sorted by ``end``.

    The accumulator holds one entry per position so far: the best path's cost and its last edge.
    Spark copies it at every step, so each step processes all edges that end at the same position.
    """

    def make_entry(cost: Column, start: Column, piece_id: Column) -> Column:
        return F.struct(cost.alias("cost"), start.alias("start"), piece_id.alias("id"))

    def add_edge_cost(cost: Column, edge: Column) -> Column:
        if not is_bpe:
            return cost + edge["cost"]
        offset = edge["start"] * F.lit(MERGE_POSITION_SCALE).cast("bigint")
        merges = F.array(F.transform(edge["cost"], lambda merge: merge + offset), cost)
        return F.when(
            F.size(edge["cost"]) > 0, F.sort_array(F.flatten(merges))
        ).otherwise(cost)

    def forward_pass(ends: Column) -> Column:
        def forward_step(best_paths: Column, position: Column) -> Column:
            start_index = F.array_position(ends, position).cast("int")
            end_index = F.array_position(ends, position + 1).cast("int")
            candidates = F.transform(
                F.slice(edges, start_index, end_index - start_index),
                lambda x: make_entry(
                    add_edge_cost(best_paths[x["start"]]["cost"], x),
                    x["start"],
                    x["id"],
                ),
            )
            return F.array_append(best_paths, F.array_min(candidates))

        initial_cost = F.array(F.lit(_NO_MERGE)) if is_bpe else F.lit(0.0)
        return F.aggregate(
            positions,
            F.array(make_entry(initial_cost, F.lit(0), F.lit(0))),
            forward_step,
            backtrack,
        )

    def backtrack(best_paths: Column) -> Column:
        def backtrack_step(acc: Column, _: Column) -> Column:
            start = best_paths[acc[0]]["start"]
            return F.when(start > 0, F.array_prepend(acc, start)).otherwise(acc)

        boundaries = F.aggregate(positions, F.array(word_length), backtrack_step)
        return F.transform(boundaries, lambda boundary: best_paths[boundary]["id"])

    word_length = F.length("word")
    positions = F.sequence(F.lit(1), word_length)
    return evaluate_once(F.array_append(edges["end"], word_length + 1), forward_pass)


def _apply_byte_fallback(path: Column, first_byte_id: int) -> Column:
    def get_byte_ids(position: Column) -> Column:
        hex_bytes = F.regexp_extract_all(
            F.hex(F.col("word").substr(position, F.lit(1))), F.lit(".."), 0
        )
        return F.transform(
            hex_bytes, lambda byte: F.conv(byte, 16, 10).cast("int") + first_byte_id
        )

    id_arrays = F.transform(
        path, lambda x: F.when(x < 0, get_byte_ids(-x)).otherwise(F.array(x))
    )
    return F.when(F.array_min(path) < 0, F.flatten(id_arrays)).otherwise(path)
