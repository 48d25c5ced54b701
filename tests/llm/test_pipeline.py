"""Test the pipeline with injected low-quality and duplicate rows, edge cases and empty input."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from starhouse.runtime import create_literal_df, stage
from tests.llm.corpus import (
    documents,
    numbered,
    edge_case_documents,
    collect_documents,
    random_text,
)


def write_tables(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    labels_df = create_literal_df(spark, labels, "doc_id bigint, quality int")
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, random_text(n, 200), "books" if n % 3 else "web") for n in range(60)
    ]
    # Synthetic, deliberately corrupted text.
    low_quality_rows = numbered((f"WIN{n}!!! " * 200 for n in range(30)), 100)
    exact_duplicate = (200, *clean_rows[0][1:])
    near_duplicate = (201, clean_rows[1][1] + " more", "web")
    labels = [(row[0], 1) for row in clean_rows] + [
        (row[0], 0) for row in low_quality_rows
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*clean_rows, *low_quality_rows, exact_duplicate, near_duplicate],
        labels,
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, data_dir))
        stage_outputs.append(Counter(collect_documents(docs_df)))
    filtered, exact_deduped, near_deduped, mixed = stage_outputs
    assert filtered == Counter([*clean_rows, exact_duplicate, near_duplicate])
    assert exact_deduped == Counter([*clean_rows[1:], exact_duplicate, near_duplicate])
    assert near_deduped == Counter([*clean_rows[1:], exact_duplicate])
    assert mixed.keys() <= near_deduped.keys()
    assert Counter(source for _, _, source in mixed.elements()) == {
        "books": 20,
        "web": 40,
    }

    packed_rows = (
        corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
        .filter("start = 0")
        .collect()
    )
    assert Counter(row.doc_id for row in packed_rows) == Counter(
        row[0] for row in mixed.elements()
    )


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_runs_end_to_end_on_edge_case_and_empty_corpora(spark, tmp_path, rows):
    data_dir = write_tables(spark, tmp_path, rows, [(None, None)])
    corpus_pipeline.main([data_dir, f"{data_dir}/sequences"])
    sequences = spark.read.parquet(f"{data_dir}/sequences").collect()
    assert all(len(row.ids) == 4 * 2048 for row in sequences)
    packed_doc_ids = {doc_id for row in sequences for doc_id in row.doc_ids}
    assert packed_doc_ids <= {row[0] for row in rows} and bool(packed_doc_ids) == bool(
        rows
    )
