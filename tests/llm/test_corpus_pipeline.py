"""Test the pipeline and its stages on a corpus with injected defects. The low-quality text and PII are synthetic."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, table
from tests.support import collect_sorted_rows

CORPUS_SCHEMA = pa.schema(
    [
        *DOCUMENT_SCHEMA,
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 60 + 40 * doc_id) for doc_id in range(40)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 80).replace(" ", " | ") for doc_id in range(100, 130)
}
EDGE_CASE_DOCS = {
    200: CLEAN_DOCS[5],
    201: f"{CLEAN_DOCS[6]} appended",
    202: "too short",
    203: f"{generate_text(203, 70)} ann@mail.example end",
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "xx", "made-up", len(text))
        for doc_id, text in (CLEAN_DOCS | LOW_QUALITY_DOCS | EDGE_CASE_DOCS).items()
    ]
    pq.write_table(
        pa.table(list(zip(*rows)), schema=CORPUS_SCHEMA), folder / "documents.parquet"
    )
    labels = {"doc_id": [*range(20), *range(100, 120)], "quality": [1] * 20 + [0] * 20}
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    return str(folder)


def test_pipeline_packs_filtered_deduplicated_and_masked_documents(
    spark, corpus, tokenizer
):
    tokens_by_doc = defaultdict(list)
    for row in corpus_pipeline.run(spark, corpus).orderBy("piece").collect():
        tokens_by_doc[row.doc_id].extend(np.frombuffer(row.ids, "<u4").tolist())
    expected = CLEAN_DOCS | {203: f"{generate_text(203, 70)} [EMAIL] end"}
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 3, 3, 4, 5]),
        ("ngram_jaccard_join", [None, 1, 3, 5]),
        ("pii", [None, 1, 2, 3, 3, 4, 5]),
        ("best_fit_packing", [None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_stage_handles_edge_case_rows_column_name_collisions_and_empty_input(
    spark, corpus, name, kept
):
    rows = [
        (1, None),
        (2, ""),
        (3, CLEAN_DOCS[3]),
        (3, CLEAN_DOCS[3]),
        (4, CLEAN_DOCS[3]),
        (None, CLEAN_DOCS[4]),
        (5, generate_text(5, 50_000)),
    ]
    docs_df = table(spark, rows, CORPUS_SCHEMA).withColumns(
        dict.fromkeys(["ids", "kept", "spans", "text_hash"], lit("x"))
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs_df, corpus)
    if stage is corpus_pipeline.pack:
        result_df = result_df.where("piece = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(result_df.select("doc_id")) == [
        (doc_id,) for doc_id in kept
    ]
    assert stage(spark, table(spark, [], CORPUS_SCHEMA), corpus).collect() == []
