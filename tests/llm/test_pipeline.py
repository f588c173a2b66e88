"""End-to-end tests that each pipeline stage transforms the previous stage's output."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from wardtally.llm.frames import store


def dataset(spark, data_dir, documents, trusted_ids):
    documents.write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.createDataFrame(
        [(n, 1) for n in trusted_ids], "doc_id long, quality int"
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_handles_injected_and_edge_case_rows(spark, tmp_path, tokenizer_dir):
    rng = random.Random(18)
    texts = ["\n".join(generate_text(rng, 80) for _ in range(3)) for _ in range(120)]
    unique_line = generate_text(rng, 60)
    injected_texts = {
        # Deliberately corrupted so that the quality filter drops it.
        200: " | ".join(generate_text(rng, 100).upper().split()),
        201: texts[0],
        202: unique_line + "\n" + texts[1].split("\n")[0] + "s",
        203: texts[2].replace("\n", " ") + " ba",
    }
    rows = [
        (n, text, "en", "ab"[n % 2])
        for n, text in [*enumerate(texts), *injected_texts.items()]
    ]
    output_columns = (
        "kept",
        "perplexity",
        "lines_kept",
        "size",
        "copies",
        "target",
        "token_ids",
    )
    docs = documents = corpora.with_conflicting_columns(
        create_corpus_df(spark, rows + edge_case_rows()), *output_columns
    )
    data_dir = dataset(spark, tmp_path, documents, range(0, 120, 2))
    outputs = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = store(stage(spark, docs, data_dir))
        outputs.append(docs)
    assert all(output.dtypes == documents.dtypes for output in outputs[:-1])
    filtered, line_deduped, doc_deduped, mixed, tokenized = (
        output.collect() for output in outputs
    )

    def get_dropped_ids(output_rows):
        return {row[0] for row in rows} - {row.doc_id for row in output_rows}

    assert [
        get_dropped_ids(filtered),
        get_dropped_ids(line_deduped),
        get_dropped_ids(doc_deduped),
    ] == [{200}, {200, 201}, {200, 201, 203}]
    assert [(x.text, x.n_chars) for x in line_deduped if x.doc_id == 202] == [
        (unique_line, len(unique_line))
    ]
    assert set(mixed) <= set(doc_deduped)
    assert {row[name] for row in mixed for name in output_columns} == {"mine"}
    corpora.assert_conflicting_columns_preserved(mixed)
    word_counts = Counter(row.source for row in mixed for _ in split_words(row.text))
    assert word_counts["a"] / word_counts["b"] == pytest.approx(5 / 2, rel=0.05)
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in tokenized
    )


def test_empty_input(spark, tmp_path, tokenizer_dir):
    assert corpus_pipeline.run(
        spark, dataset(spark, tmp_path, create_corpus_df(spark, []), [])
    ).isEmpty()
