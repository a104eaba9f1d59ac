"""Test that each corpus pipeline stage removes exactly the content it targets."""

import hashlib

import pytest

import corpus_pipeline
from gesso.llm.tables import SCHEMAS
from gesso.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    extract_ids_and_texts,
    make_edge_case_documents,
    generate_text,
    to_sorted_tuples,
)
from tests.llm.test_bpe import reference_token_ids

BENCHMARK_ITEM = generate_text(700, 30)
FOOTER = "\n".join(generate_text(seed, 5) for seed in range(710, 740))
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(1, 100)]
# "grobnik" is a nonsense word that stands in for an insult.
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 40)} grobnik") for doc_id in range(100, 115)
]
DOCS_WITH_FOOTER = [
    (doc_id, f"{generate_text(doc_id, 400)}\n{FOOTER}") for doc_id in (200, 201)
]
DUPLICATE_DOCS = [(300, CLEAN_DOCS[0][1]), (301, CLEAN_DOCS[1][1].replace(" ", "  "))]
CONTAMINATED_DOCS = [(400, f"{generate_text(400, 50)} {BENCHMARK_ITEM}")]
ROWS = CLEAN_DOCS + TOXIC_DOCS + DOCS_WITH_FOOTER + DUPLICATE_DOCS + CONTAMINATED_DOCS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [(doc_id, text, None, "test", len(text)) for doc_id, text in ROWS],
        "labels": [
            (doc_id, 1, int(doc_id >= 100))
            for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS[:10]
        ],
        "benchmark": [(0, BENCHMARK_ITEM)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_each_stage_removes_only_targeted_content(spark, folder):
    docs_df = documents(spark, ROWS + make_edge_case_documents())
    current_rows, removed_by_stage = extract_ids_and_texts(docs_df), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        output_rows = extract_ids_and_texts(docs_df)
        removed_by_stage[name], current_rows = (
            set(current_rows) - set(output_rows),
            output_rows,
        )
    assert removed_by_stage == {
        "toxicity": set(TOXIC_DOCS),
        "line_dedup": {DOCS_WITH_FOOTER[1]},
        "near_dedup": {*DUPLICATE_DOCS, (901, ""), (902, " \n\t\n"), (None, None)},
        "decontamination": set(CONTAMINATED_DOCS),
    }
    assert (
        len(current_rows) == len(set(current_rows))
        and dict(current_rows)[201].count("\n") < 10
    )

    encoded = corpus_pipeline.bpe(spark, docs_df, folder).collect()
    assert to_sorted_tuples(encoded) == to_sorted_tuples(
        (
            doc_id,
            ids := reference_token_ids(text),
            len(ids),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text in current_rows
    )


def test_line_dedup_updates_n_chars(spark, folder):
    deduplicated_df = corpus_pipeline.line_dedup(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert all(row.n_chars == len(row.text) for row in deduplicated_df.collect())


def test_all_stages_handle_empty_input(spark, folder):
    docs_df = spark.createDataFrame([], SCHEMAS["documents"])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
    assert docs_df.collect() == []


def test_run_encodes_remaining_documents(spark, folder):
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, folder).collect()
    ) == sorted(dict(CLEAN_DOCS + DOCS_WITH_FOOTER))
