"""Test the corpus pipeline end to end, and every job on empty tables."""

import os

import pytest
import sentencepiece

import corpus_pipeline
from quotemill.llm import jobs
from quotemill.llm.__main__ import main
from quotemill.llm.tables import SCHEMAS
from tests.llm.corpus import make_df, write_corpus, generate_words


def test_cli_writes_job_output(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, pages=[(1, "u", "<p>Hello")])
    main(
        ["page_texts", "--tables", corpus_dir, "--output", f"{corpus_dir}/result"],
        spark,
    )
    assert spark.read.parquet(f"{corpus_dir}/result").collect() == [
        (1, "u", "Hello", 5)
    ]


@pytest.mark.parametrize("job", [*jobs.JOBS, corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    def generate_text(seed: int, length: int = 100) -> str:
        return " ".join(generate_words(seed, length))

    clean_docs = {doc_id: generate_text(doc_id) for doc_id in range(60)} | {
        60: generate_text(60, 30_000)
    }
    spam_docs = {doc_id: "BUY!! " * doc_id for doc_id in range(100, 160)}
    # The password is synthetic test data.
    edge_cases = {
        200: f"{clean_docs[1]} again",
        201: f"{generate_text(201)} {generate_text(999, 30)}",
        202: f"{generate_text(202)} password=not-a-real-one",
        203: None,
        204: "",
        None: generate_text(205),
    }
    rows = [*(clean_docs | spam_docs | edge_cases).items(), (2, clean_docs[2])]
    labels = [(doc_id, int(doc_id in clean_docs)) for doc_id in clean_docs | spam_docs]
    corpus_dir = write_corpus(
        tmp_path, labels=labels, benchmark=[(1, generate_text(999, 30))]
    )

    docs_df, remaining_ids = make_df(spark, rows, SCHEMAS["documents"]), [
        doc_id for doc_id, _ in rows
    ]
    columns = docs_df.columns
    dropped_by_stage = [[*spam_docs, 203, 204], [200, None, 2], [201], [], []]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, dropped_by_stage, strict=True
    ):
        assert docs_df.columns == columns
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert sorted((row.doc_id for row in docs_df.collect()), key=str) == sorted(
            remaining_ids, key=str
        )

    model_path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL_FILE)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    decoded = {row.doc_id: tokenizer.decode(row.ids) for row in docs_df.collect()}
    assert decoded == clean_docs | {202: f"{generate_text(202)} <SECRET>"}
