from collections import Counter

import corpus_pipeline
from tallyhouse.llm.tables import read_table
from tallyhouse.operators.frames import from_rows
from tallyhouse.sources.storage import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns


def test_each_stage_processes_previous_stage_output(spark, medium):
    stored_df = read_table(spark, medium, "documents")
    high_quality_df = stored_df.join(
        read_table(spark, medium, "labels"), "doc_id"
    ).filter("quality = 1 AND n_chars > 5000")
    original = high_quality_df.orderBy("doc_id").first()
    words = original.text.split()
    injected_texts = {
        10**6: "### ".join(words),
        10**6 + 1: original.text,
        10**6 + 2: " ".join(words),
        10**6
        + 3: " ".join(words[: len(words) // 2])
        + "\n"
        + " ".join(words[len(words) // 2 :]),
    }
    extra_rows = [
        (*row, None, None, None)
        for row in [
            *injected_texts.items(),
            *((None, text) for text in 2 * EDGE_CASE_TEXTS),
        ]
    ]
    documents_df = with_conflicting_columns(
        stored_df.union(from_rows(spark, extra_rows, stored_df.schema.toDDL()))
    )

    expected_dtypes = documents_df.dtypes
    injected_by_stage = []
    doc_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == expected_dtypes
        documents_df = materialize(stage(spark, documents_df, medium))
        doc_level_df = (
            documents_df.filter("piece = 0")
            if "piece" in documents_df.columns
            else documents_df
        )
        doc_counts_by_stage.append(
            Counter(row.doc_id for row in doc_level_df.select("doc_id").collect())
        )
        injected_by_stage.append(
            [
                doc_id - 10**6
                for doc_id in injected_texts
                if doc_id in doc_counts_by_stage[-1]
            ]
        )
    assert (
        injected_by_stage[:3] == [[1, 2, 3], [2, 3], injected_by_stage[2]]
        and 3 not in injected_by_stage[2]
    )
    assert original.doc_id in doc_counts_by_stage[2]
    assert (
        doc_counts_by_stage[3].keys() < doc_counts_by_stage[2].keys()
        and max(doc_counts_by_stage[3].values()) > 1
    )
    assert doc_counts_by_stage[4] == doc_counts_by_stage[3]


def test_handles_empty_corpus(spark, small, tmp_path):
    for table_name in ("documents", "labels"):
        read_table(spark, small, table_name).limit(0).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
