"""Tests for the pipeline stages from raw documents to packed sequences."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns
from tillmark.llm import __main__ as command_line
from tillmark.llm import queries
from tillmark.llm.frames import checkpoint_and_release_shuffles


def test_each_stage_transforms_previous_stage_output(spark, medium):
    corpus = pq.read_table(f"{medium}/documents.parquet")
    long_text = " ".join(f"w{n}" for n in range(150_000))
    edge_cases = [
        {"doc_id": -1},
        {"doc_id": -2, "text": ""},
        {"doc_id": -3, "text": long_text},
        {"text": "x"},
    ]
    rows = pa.concat_tables(
        [corpus, corpus[:20], pa.Table.from_pylist(edge_cases, corpus.schema)]
    )
    docs = with_conflicting_columns(
        spark.createDataFrame(rows), "score", "kept", "copy"
    )
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = checkpoint_and_release_shuffles(stage(spark, docs, medium))
        results.append(docs.drop("ids").collect())
    non_toxic, exact_deduped, near_deduped, mixed, packed = results

    retained_ids = {row.doc_id for row in non_toxic}
    confusion_matrix = Counter(
        (row.toxic, row.doc_id in retained_ids)
        for row in queries.read_table(spark, medium, "labels").collect()
    )
    assert (
        confusion_matrix[0, False] <= 1
        and confusion_matrix[1, False] > 4 * confusion_matrix[1, True]
    )
    assert {-1, None, -2, -3} <= retained_ids

    def normalize_texts(stage_rows) -> list[bytes]:
        return [b"".join((row.text or "").encode().split()) for row in stage_rows]

    assert sorted(normalize_texts(exact_deduped)) == sorted(
        set(normalize_texts(non_toxic))
    )
    texts = {row.doc_id: row.text for row in exact_deduped if row.doc_id is not None}
    cluster_roots = {root for _, _, root in brute_force.similarity_clusters(texts)}
    assert Counter(row.doc_id for row in near_deduped) == Counter(
        [*cluster_roots, None]
    )
    assert set(mixed) < set(near_deduped) and len(mixed) > len(set(mixed))
    start_counts = Counter(chunk.doc_id for chunk in packed if chunk.start == 0)
    assert start_counts == Counter(row.doc_id for row in mixed)


def test_empty_corpus_produces_no_sequences(spark, small, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_schema(f"{small}/{name}").empty_table(), tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_writes_query_result(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["exact_copies", small, str(tmp_path / "copies")])
    document_count = queries.read_table(spark, small, "documents").count()
    assert spark.read.parquet(str(tmp_path / "copies")).count() == document_count
