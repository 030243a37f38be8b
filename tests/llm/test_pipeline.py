"""End-to-end tests for the corpus pipeline. All low-quality text and PII are synthetic."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from tests.builders import to_arrow
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from topicweir.llm.bpe.vocabulary import Vocabulary
from topicweir.llm.corpus import read_table
from topicweir.storage import ScratchSpace


def write_corpus(data_dir: Path, documents: list[tuple], labels: list[tuple]) -> str:
    rows = [(doc_id, text, None, None, len(text or "")) for doc_id, text in documents]
    pq.write_table(to_arrow(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet")
    pq.write_table(
        to_arrow(labels, "doc_id bigint, quality int"), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(n, generate_prose(80, n)) for n in range(30)]
    low_quality_rows = [
        (100 + n, generate_prose(80, 100 + n).replace(" ", "$$$ ")) for n in range(15)
    ]
    pii_text = generate_prose(60, 200) + " jo@example.org"
    edge_case_rows = [
        (200, pii_text),
        (201, clean_rows[3][1]),
        clean_rows[4],
        (None, generate_prose(20_000, 300)),
    ]
    edge_case_rows += [(400 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    labels = [(n, 1) for n in range(20)] + [(100 + n, 0) for n in range(10)]
    data_dir = write_corpus(
        tmp_path, clean_rows + low_quality_rows + edge_case_rows, labels
    )

    docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    rows_by_stage = {}
    input_dtypes = docs.dtypes
    with ScratchSpace(spark) as scratch:
        for name, stage in corpus_pipeline.STAGES:
            assert docs.dtypes == input_dtypes
            docs = scratch.table(stage(spark, docs, data_dir))
            rows_by_stage[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows if (row.doc_id or 0) < 400)
        for name, rows in rows_by_stage.items()
    }
    assert id_counts["quality"] == Counter([*range(30), 200, 201, 4, None])
    assert (
        id_counts["near_duplicates"]
        == id_counts["personal_data"]
        == Counter([*range(30), 200, None])
    )
    assert id_counts["tokens"] == id_counts["source_mix"] and set(
        id_counts["tokens"].values()
    ) == {1, 2}
    assert preserves_conflicting_columns(rows_by_stage["source_mix"])

    expected_texts = dict(clean_rows + edge_case_rows) | {
        200: pii_text.replace("jo@example.org", "[EMAIL]")
    }
    for row in rows_by_stage["personal_data"]:
        assert (row.text, row.n_chars) == (
            expected_texts[row.doc_id],
            len(expected_texts[row.doc_id] or ""),
        )
    token_bytes = Vocabulary.load().tokens
    for row in rows_by_stage["tokens"]:
        assert (
            b"".join(token_bytes[token_id] for token_id in row.token_ids).decode()
            == expected_texts[row.doc_id]
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    tokens_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, [], []), str(tmp_path / "tokens")
    )
    assert "token_ids" in tokens_df.columns and not tokens_df.collect()
