"""Validate each pipeline stage's output against its input."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from riskloom.sources.literals import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus,
    prose,
    read_sample_column,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tables(spark, samples):
    """Run the pipeline once and return each stage's input rows, followed by the final output."""
    stage_inputs = []

    def capture_input(stage):
        def run_stage(session, docs, sf_dir):
            stage_inputs.append(docs.collect())
            return stage(session, docs, sf_dir)

        return run_stage

    with pytest.MonkeyPatch.context() as patch:
        stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        result = corpus_pipeline.run(spark, samples).collect()
    return [*stage_inputs, result]


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_stages_leave_retained_documents_unchanged(tables):
    for input_rows, output_rows in zip(tables[:4], tables[1:5]):
        assert (
            set(output_rows) < set(input_rows)
            and output_rows[0].asDict().keys() == input_rows[0].asDict().keys()
        )


def test_quality_filter_matches_labels(samples, tables):
    labels = read_sample_column(samples, "labels", "quality")
    retained_counts = ids(tables[1])
    assert sum(
        retained_counts[doc_id] != label for doc_id, label in labels.items()
    ) <= 0.01 * len(labels)


def test_deduplication_keeps_one_document_per_group(tables):
    component_ids = brute_force.components(
        {row.doc_id: row.text for row in tables[1]}, 5, 80
    )
    assert ids(tables[2]) == Counter(set(component_ids.values()))


def test_decontamination_removes_only_contaminated_documents(samples, tables):
    items = read_sample_column(samples, "benchmark", "text").values()
    assert ids(tables[3]) == ids(
        row for row in tables[2] if not any(item in row.text for item in items)
    )


def test_mixing_upsamples_documents_and_preserves_word_count(tables):
    n_input_words, n_output_words = (
        sum(len(brute_force.words(row.text)) for row in rows) for rows in tables[3:5]
    )
    assert n_output_words == pytest.approx(n_input_words, rel=0.03) and set(
        ids(tables[4]).values()
    ) == {1, 2, 3}


def test_token_files_contain_every_mixed_row(tables):
    index_rows = sorted(tables[5], key=lambda row: row.start)
    assert [row.doc_id for row in index_rows] == sorted(row.doc_id for row in tables[4])
    assert [row.start for row in index_rows] == [
        0,
        *accumulate(row.n_tokens for row in index_rows[:-1]),
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_and_empty_input(spark, tmp_path, rows):
    labels = create_local_df(
        spark, [(1, 1), (2, None), (None, 0)], "doc_id long, quality int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = create_local_df(
        spark, [(1, prose(6)), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = with_conflicting_columns(make_corpus(spark, rows)).withColumn(
        "source", expr("string(NULL)")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    input_rows, results = to_multiset(docs), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(to_multiset(docs))

    clean_rows = to_multiset(row for row in input_rows if row[1] != prose(6))
    assert results[:4] == [
        input_rows,
        to_multiset(set(input_rows)),
        clean_rows,
        clean_rows,
    ]
    assert to_multiset(row[:1] for row in results[4]) == to_multiset(
        row[:1] for row in clean_rows
    )
