"""The insults and the benchmark item here are made up for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.made_up import create_documents_df, prose
from tests.support.compare import assert_rows_equal
from wiretally.llm import pieces
from wiretally.llm.queries import PIECE_MODEL
from wiretally.session import create_small_df

EXTRA_COLUMNS = ("score", "key", "piece_ids")


def write_tables(spark, tables_dir, rows) -> str:
    tables = {
        "documents": create_documents_df(spark, rows, *EXTRA_COLUMNS),
        "labels": create_small_df(
            spark, [(1, 1), (3, 0), (6, None)], "doc_id bigint, toxic int"
        ),
        "benchmark": create_small_df(
            spark, [(1, prose(30, "item"))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    text = prose(200, 1)
    toxic = [(1, f"{text} you stup1d ID!OT, you moron")]
    duplicates = [(3, text.upper()), (4, f"{text} more"), (8, "twice")]
    contaminated = [(5, f"{prose(50, 2)} {prose(30, 'item')}")]
    clean = [
        (2, text),
        (6, None),
        (7, ""),
        (8, "twice"),
        (None, "no id"),
        (9, prose(30_000, 3)),
    ]
    tables_dir = write_tables(
        spark, tmp_path, toxic + duplicates + contaminated + clean
    )

    encoded_df = corpus_pipeline.run(spark, tables_dir, f"{tables_dir}/stages")
    expected_by_stage = {
        "1-toxicity": duplicates + contaminated + clean,
        "2-near_dedup": contaminated + clean,
        "3-decontamination": clean,
    }
    for name, rows in expected_by_stage.items():
        assert_rows_equal(
            spark.read.parquet(f"{tables_dir}/stages/{name}"),
            [(*r, *EXTRA_COLUMNS) for r in rows],
        )
    decoded_df = pieces.decode(encoded_df, PIECE_MODEL, keep=["doc_id", "round_trips"])
    assert_rows_equal(
        decoded_df, [(doc_id, True, text or "") for doc_id, text in clean]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    tables_dir = write_tables(
        spark, tmp_path, [(doc_id, "text") for doc_id in range(4)]
    )
    output_dir, stage_calls = tmp_path / "stages", []
    partial_file = output_dir / "2-second" / "part-0.parquet"

    def make_drop_stage(doc_id: int):
        def stage(spark, docs, sf_dir):
            stage_calls.append(doc_id)
            if stage_calls == [1, 2]:
                partial_file.parent.mkdir()
                partial_file.write_bytes(
                    b"PAR1"
                )  # Simulate a file left by an interrupted write.
                raise ConnectionError("the cluster is gone")
            return docs.filter(docs.doc_id != doc_id)

        return stage

    stages = [
        ("first", make_drop_stage(1)),
        ("second", make_drop_stage(2)),
        ("third", make_drop_stage(3)),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, tables_dir, str(output_dir))
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, tables_dir, str(output_dir))
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, tables_dir, str(output_dir), resume=True)
        assert_rows_equal(result_df, [(0, "text", *EXTRA_COLUMNS)])
    assert stage_calls == [1, 2, 2, 3]
    assert (
        partial_file.exists() and (output_dir / "2-second-retry1" / "_SUCCESS").exists()
    )
