from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from foldwise import cli
from foldwise.llm import jobs
from foldwise.storage import store
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import query

# The password is a dummy value for the test.
SEEDED_ROWS = [
    (100, generate_text(100, 80) + " password=madeup123", "en", "books", 0),
    (101, generate_text(101, 80).replace(" ", "$$$ "), "en", "books", 0),
    (102, generate_text(5, 40_000) + " and one more line", "en", "web", 0),
]


def run_pipeline_stages(spark, docs, data_dir: str) -> list[list]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, with_conflicting_columns(docs), data_dir))
        results.append(docs.collect())
    return results


def test_every_stage_transforms_edge_case_rows(spark, small_data):
    *cleaning_outputs, packed = run_pipeline_stages(
        spark, documents(spark, EDGE_CASE_ROWS + SEEDED_ROWS), small_data
    )
    filtered, deduplicated, redacted, mixed = cleaning_outputs
    assert all(
        tuple(rows[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        for rows in cleaning_outputs
    )

    filtered_ids, deduplicated_ids = (
        Counter(row.doc_id for row in rows) for rows in (filtered, deduplicated)
    )
    assert filtered_ids.keys().isdisjoint([0, 1, 2, 3, 4, 6, 101]) and (
        filtered_ids[8],
        filtered_ids[None],
    ) == (3, 2)
    assert filtered_ids - deduplicated_ids == Counter([8, 9, 102])

    changed_texts = {row.text for row in redacted} - {row.text for row in deduplicated}
    assert changed_texts == {generate_text(100, 80) + " [REDACTED]"} and all(
        row.n_chars == len(row.text) for row in redacted
    )

    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert sum(row.length for row in packed) > sum(
        len(words(row.text)) for row in mixed
    )


def test_handles_empty_input(spark, no_docs, small_data):
    assert run_pipeline_stages(spark, no_docs, small_data) == [[]] * 5


def test_run_deduplicates_texts_and_is_idempotent(spark, small_data, tmp_path):
    packed = corpus_pipeline.run(spark, small_data, str(tmp_path)).toPandas()
    output_files = set(tmp_path.glob("*/*.parquet"))
    assert corpus_pipeline.run(spark, small_data, str(tmp_path)).count() == len(packed)
    assert set(tmp_path.glob("*/*.parquet")) == output_files
    texts = (
        query(small_data, "FROM documents")
        .set_index("doc_id")
        .text[packed.doc_id.unique()]
    )
    assert len(texts) > 100 and texts.is_unique
    assert packed.groupby("sequence_id").length.sum().max() <= jobs.SEQUENCE_TOKENS


def test_jobs_run_from_the_command_line(spark, small_data, tmp_path):
    jobs_by_name = {job.__name__: job for job in jobs.JOBS}
    for name in jobs_by_name:
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"], spark, jobs_by_name)
    cli.main(
        [
            "shard_manifest",
            "--data-dir",
            small_data,
            "--shards",
            "3",
            "--result",
            f"{tmp_path}/m",
        ],
        spark,
        jobs_by_name,
    )
    assert set(pd.read_parquet(tmp_path / "m").shard) == {0, 1, 2}
