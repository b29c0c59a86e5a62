"""Tests for service model versioning."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from tests.support.compare import assert_rows_equal, collect_dicts, to_utc_datetime
from tests.support.made_up import create_log_df
from wiretally.functions.times import with_valid_timestamp
from wiretally.models.services import (
    label_connections,
    save_version,
    score_with_saved_models,
)


def test_each_period_is_scored_by_its_own_model_version(spark, sample_tables, tmp_path):
    predictions = collect_dicts(
        score_with_saved_models(spark, sample_tables, model_dir=str(tmp_path))
    )
    assert all(
        row["model_version"] == 1 + (row["ts"] >= datetime(2025, 3, 12))
        for row in predictions
    )
    for version in (1, 2):
        labelled = [
            r
            for r in predictions
            if r["actual_service"] and r["model_version"] == version
        ]
        ((_, majority_count),) = Counter(
            row["actual_service"] for row in labelled
        ).most_common(1)
        errors = sum(
            row["predicted_service"] != row["actual_service"] for row in labelled
        )
        assert errors <= (len(labelled) - majority_count) / 3

    assert save_version(spark, None, str(tmp_path)) == 3
    minimal_df = with_valid_timestamp(
        create_log_df(spark, "conn_log", [{"ts": "1", "uid": "C"}])
    )
    assert_rows_equal(
        label_connections(minimal_df, str(tmp_path)),
        [(to_utc_datetime(1), "C", 3, None, None)],
    )
    assert (
        label_connections(minimal_df, str(tmp_path), version=1)
        .first()
        .predicted_service
    )
    with pytest.raises(FileNotFoundError):
        label_connections(minimal_df, str(tmp_path), version=4)
