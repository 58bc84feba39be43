"""Tests that each pipeline stage removes its injected bad document and preserves the clean ones."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from hopledger.session import written_out
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS


def test_each_stage_removes_its_injected_document(spark, sample_data, tmp_path):
    documents = pq.read_table(f"{sample_data}/documents.parquet")
    benchmark_text = pq.read_table(f"{sample_data}/benchmark.parquet")["text"][
        0
    ].as_py()
    rng = random.Random(11)

    def make_sentence(num_words: int) -> str:
        return (
            " ".join(
                "".join(rng.choices("aeiouhnrst", k=7)) for _ in range(num_words)
            ).capitalize()
            + "."
        )

    # The injected texts are synthetic.
    lines = "\n".join(make_sentence(15) for _ in range(8))
    essay = make_sentence(300)
    bad_texts = {
        "quality_classifier": make_sentence(80).replace(" ", "%%% "),
        "line_dedup": lines,
        "jaccard_join": essay + " And so on.",
        "benchmark_decontamination": f"{make_sentence(90)} {benchmark_text} {make_sentence(90)}",
    }
    bad_ids = {stage: 20_000 + i for i, stage in enumerate(bad_texts)}
    clean_texts = {10_000: lines, 10_001: essay}
    rows = [
        *clean_texts.items(),
        *zip(bad_ids.values(), bad_texts.values()),
        *EDGE_CASE_ROWS,
    ]
    injected = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], documents.schema
    )
    documents = pa.concat_tables([documents, injected])
    extra_columns = (*CONFLICTING_COLUMNS, "kept", "n_words", "n_lines_removed")
    for name in extra_columns:
        documents = documents.append_column(name, pa.array([name] * len(documents)))
    pq.write_table(documents, tmp_path / "documents.parquet")

    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = written_out(stage(spark, docs_df, sample_data))
        texts = dict(docs_df.select("doc_id", "text").collect())
        assert docs_df.columns == documents.column_names
        assert bad_ids.pop(name) not in texts and set(bad_ids.values()) <= set(texts)
        assert clean_texts.items() <= texts.items()
    assert docs_df.where("n_chars <> length(text)").isEmpty()
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_data)
    assert mixed_df.select(
        *(f"`{name}`" for name in extra_columns)
    ).distinct().collect() == [extra_columns]
    assert {row.doc_id for row in mixed_df.select("doc_id").collect()} < set(texts)


def test_empty_corpus_returns_empty_result(spark, empty_corpus):
    assert corpus_pipeline.run_pipeline(spark, empty_corpus).isEmpty()
