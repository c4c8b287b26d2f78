"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from pyspark.sql.functions import length

import corpus_pipeline
from blotter.workspace import write_and_reload
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    write_documents,
)
from tests.support import to_multiset


def test_each_stage_removes_expected_documents_or_passages(spark, tmp_path):
    passage = generate_text("passage")
    numeric_text = " ".join(str(n**3) for n in range(100))
    clean_texts = {n: generate_text(n, 150, ("en", "de")[n % 2]) for n in range(20, 26)}
    rows = [(n, text, ("en", "de")[n % 2]) for n, text in clean_texts.items()]
    rows += [
        (30, "spam " * 99),
        (31, numeric_text),
        (32, clean_texts[20]),
        (33, replace_words(clean_texts[21], 70)),
    ]
    rows += [
        (34, f"{generate_text(34)}<{passage}"),
        (35, f"{passage}>{generate_text(35)}"),
        *EDGE_CASE_ROWS[:10],
    ]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    schema, dropped_ids = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, write_and_reload(
            stage(spark, docs_df, ""), str(tmp_path / name)
        )
        assert docs_df.dtypes == schema
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in to_multiset(input_df.select("doc_id"))
            - to_multiset(docs_df.select("doc_id"))
        }
    assert dropped_ids == {
        "quality_rules": {1, 2, 3, 4, None, 30},
        "language_id": {31},
        "near_duplicates": {5, 32, 33},
        "repeated_passages": set(),
    }
    texts = {
        row.doc_id: row.text
        for row in docs_df.filter("n_chars = length(text)").collect()
    }
    assert (
        texts.items()
        >= {
            **clean_texts,
            34: f"{generate_text(34)}<",
            35: f">{generate_text(35)}",
        }.items()
    )
    layout_df = corpus_pipeline.pack_sequences(spark, docs_df, "")
    assert to_multiset(layout_df.select("doc_id")) == to_multiset(
        docs_df.select("doc_id")
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).isEmpty()
