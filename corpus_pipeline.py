"""Prepare training tokens: filter toxic documents, deduplicate, decontaminate, then tokenize.

    spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR [--resume]

See `wiretally.llm.queries` for the input tables. Each stage takes a session, the previous stage's
output, and the tables directory. The first three stages filter rows without modifying them.
Null and empty texts pass every stage and produce no tokens, and nulls in other columns are allowed.
Duplicate rows are reduced to one. The filters preserve extra columns, regardless of their names.
"""

from __future__ import annotations

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from wiretally.llm import pieces
from wiretally.llm.decontamination import drop_contaminated
from wiretally.llm.duplicates import drop_near_duplicates
from wiretally.llm.queries import (
    PIECE_MODEL,
    learn_corpus_lexicon,
    read_table,
    read_text_table,
)
from wiretally.llm.toxicity import drop_toxic
from wiretally.session import build_session, scratch_folder
from wiretally.storage.folder import HadoopFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the `labels` table."""
    return drop_toxic(docs, learn_corpus_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `piece_ids`, a token count and a round-trip flag."""
    return pieces.encode(docs, PIECE_MODEL, keep=["doc_id"])


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage is written as Parquet to a new subfolder of `output_dir`, and read back for the next.
    `output_dir` defaults to a new folder under `spark.checkpoint.dir`.

    With `resume`, a run over the same tables continues after the last completed stage. Partial
    output is left in place, and its stage is rerun in a subfolder suffixed `-retry1` and so on.
    """
    output = HadoopFolder(spark, output_dir or scratch_folder(spark, "corpus"))

    def materialize_stage(stage_number: int) -> DataFrame:
        if not stage_number:
            return read_text_table(spark, sf_dir, "documents")
        name, stage = STAGES[stage_number - 1]
        subfolder = (
            _resolve_stage_subfolder(output, f"{stage_number}-{name}")
            if resume
            else f"{stage_number}-{name}"
        )
        location = f"{output.location}/{subfolder}"
        if not output.exists(subfolder):
            stage(spark, materialize_stage(stage_number - 1), sf_dir).write.parquet(
                location
            )
        elif not resume:
            raise FileExistsError(
                f"{location} exists; resume that run, or choose a new folder"
            )
        return spark.read.parquet(location)

    return materialize_stage(len(STAGES))


def _resolve_stage_subfolder(output: HadoopFolder, name: str) -> str:
    """Return the stage's first subfolder that is either complete or does not exist yet."""
    candidates = (f"{name}-retry{attempt}" if attempt else name for attempt in count())
    return next(
        c for c in candidates if output.exists(f"{c}/_SUCCESS") or not output.exists(c)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output_dir", help="gets one new subfolder for each stage")
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages that are complete"
    )
    arguments = parser.parse_args()
    run(
        build_session(),
        arguments.tables_dir,
        arguments.output_dir,
        resume=arguments.resume,
    )
