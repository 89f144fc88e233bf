"""Test that each pipeline stage removes the bad data it targets and preserves clean documents."""

import numpy as np

import corpus_pipeline
from breachbook.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from breachbook.session import stage
from breachbook.sources.tables import table_path
from tests.llm.corpus import (
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import make_df

PASSAGE = generate_text(70, "passage")
CLEAN_DOCS = {doc_id: generate_text(200, doc_id) for doc_id in range(60)}
# Synthetic low-quality documents. Only the classifier rejects those with one word per line.
LOW_QUALITY_DOCS = {
    100: None,
    101: "",
    102: "spam " * 90,
    103: generate_text(200, 103).replace(" ", " | "),
}
WORD_LIST_DOCS = {
    doc_id: generate_text(200, doc_id).replace(" ", "\n") for doc_id in range(110, 125)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: f"{CLEAN_DOCS[2]} more"}
SHARED_PASSAGE_DOCS = {
    300: f"{generate_text(200, 300)}t{PASSAGE}",
    301: f"{generate_text(200, 301)}e{PASSAGE}",
}


def write_corpus(spark, corpus_dir, texts, labels):
    docs = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    for name, rows in {"documents": docs, "labels": labels}.items():
        df = with_conflicting_columns(make_df(spark, rows, CORPUS_SCHEMAS[name]))
        df.write.parquet(table_path(str(corpus_dir), name))
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | WORD_LIST_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), 0) for doc_id in CLEAN_DOCS | WORD_LIST_DOCS
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, [*texts.items(), (3, CLEAN_DOCS[3])], labels
    )

    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    schema = docs_df.schema
    for (_, run_stage), removed_docs in zip(
        corpus_pipeline.STAGES, [LOW_QUALITY_DOCS, WORD_LIST_DOCS, DUPLICATE_DOCS, {}]
    ):
        docs_df = stage(run_stage(spark, docs_df, corpus_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in removed_docs
        }
        assert (
            docs_df.schema == schema
            and {row.doc_id for row in docs_df.collect()} == texts.keys()
        )

    texts = {doc_id: text.removesuffix(PASSAGE) for doc_id, text in texts.items()}
    cleaned_rows = sorted(docs_df.select("doc_id", "text", "n_chars").collect())
    assert cleaned_rows == [(doc_id, text, len(text)) for doc_id, text in texts.items()]
    chunks = sorted(corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect())
    ids = [np.frombuffer(chunk.ids, "<u4").tolist() for chunk in chunks]
    assert ids == [
        [*token_ids, 1] for token_ids in reference_token_ids(list(texts.values()))
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
