"""Tests for the ML models, evaluated on held-out data."""

from __future__ import annotations

import string
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support.compare import (
    assert_rows_equal,
    collect_dicts,
    run_duckdb_query,
    to_utc_datetime,
)
from tests.support.made_up import create_log_df
from wiretally.defaults import FORECAST_FROM, SCORE_FROM
from wiretally.functions.times import DAY, HOUR, TimeRange, midnight
from wiretally.models.anomalies import connection_anomaly_scores
from wiretally.models.clusters import PROFILE_SERVICES, device_behaviour_clusters
from wiretally.models.dns_names import generated_dns_name_scores
from wiretally.models.forecast import traffic_forecast
from wiretally.models.services import load_version, predict_services, service_classifier
from wiretally.plans.statements import wrap_with_typed_logs
from wiretally.sources.tables import read_table, read_timestamped_log

SCORING_START = midnight(SCORE_FROM)


def test_classifier_error_is_at_most_a_third_of_majority_baseline(
    spark, sample_tables, tmp_path
):
    model_dir = str(tmp_path / "model")
    predictions = collect_dicts(
        service_classifier(spark, sample_tables, model_dir=model_dir)
    )
    labelled = [row for row in predictions if row["actual_service"]]
    ((_, majority_count),) = Counter(
        row["actual_service"] for row in labelled
    ).most_common(1)
    errors = sum(row["predicted_service"] != row["actual_service"] for row in labelled)
    assert errors <= (len(labelled) - majority_count) / 3

    holdout_df = read_timestamped_log(
        spark, sample_tables, "conn_log", TimeRange.since(SCORE_FROM)
    )
    masked_df = holdout_df.withColumns({"service": lit("x"), "id_resp_p": lit("1")})
    rescored_df = predict_services(masked_df, load_version(spark, model_dir, 1))
    assert_rows_equal(
        rescored_df, [row | {"actual_service": "x"} for row in predictions]
    )


def test_every_connection_in_scoring_period_gets_a_prediction(spark, odd_tables):
    labels_sql = (
        "SELECT uid, min(service) FILTER (service NOT IN (FROM missing)) AS actual_service "
        f"FROM conn WHERE t >= {SCORING_START}000000 AND uid NOT IN (FROM missing) GROUP BY uid"
    )
    result_df = service_classifier(spark, odd_tables).filter(
        "predicted_service IS NOT NULL"
    )
    assert_rows_equal(
        result_df.drop("predicted_service"),
        run_duckdb_query(odd_tables, wrap_with_typed_logs(labels_sql)),
    )


@pytest.mark.parametrize(("label", "predicted"), [("-", None), ("ssh", "ssh")])
def test_classifier_handles_zero_or_one_label(spark, label, predicted):
    rows = [
        {"ts": "1", "uid": "A", "service": label},
        {"ts": str(SCORING_START), "uid": "B"},
    ]
    source = {"conn_log": create_log_df(spark, "conn_log", rows)}
    assert_rows_equal(service_classifier(spark, source), [("B", None, predicted)])


def test_clusters_explain_half_of_the_variance(spark, tables):
    clusters_df = device_behaviour_clusters(spark, tables)
    shares_sql = ", ".join(
        f"count(*) FILTER (service = '{s}') / count(*)" for s in PROFILE_SERVICES
    )
    profiles_sql = (
        f"SELECT id_orig_h AS host, count(*) AS connections, [{shares_sql}] AS profile FROM conn "
        "WHERE local_orig = 'T' AND id_orig_h NOT IN (FROM missing) GROUP BY 1"
    )
    assert_rows_equal(
        clusters_df.drop("cluster_id"),
        run_duckdb_query(tables, wrap_with_typed_logs(profiles_sql)),
    )

    results = collect_dicts(clusters_df)
    points, ids = (
        np.array([row[name] for row in results]) for name in ("profile", "cluster_id")
    )
    within_cluster_sse = sum(
        points[ids == n].var(axis=0).sum() * (ids == n).sum() for n in set(ids)
    )
    assert set(ids) <= set(range(6))
    assert within_cluster_sse <= points.var(axis=0).sum() * len(points) / 2

    repartitioned_source = {
        "conn_log": read_table(spark, tables, "conn_log").repartition(5)
    }
    assert_rows_equal(device_behaviour_clusters(spark, repartitioned_source), results)


@pytest.mark.parametrize("services", [["dns", "dns"], ["dns", "ssh", "dns"]])
def test_fewer_than_k_distinct_profiles_get_one_cluster_each(spark, services):
    rows = [
        {"id_orig_h": f"h{n}", "service": service} for n, service in enumerate(services)
    ]
    source = {"conn_log": create_log_df(spark, "conn_log", rows, local_orig="T")}
    clusters_df = (
        device_behaviour_clusters(spark, source)
        .select("profile", "cluster_id")
        .distinct()
    )
    assert sorted(row.cluster_id for row in clusters_df.collect()) == list(
        range(len(set(services)))
    )


def test_forecast_outperforms_mean_baseline(spark, sample_tables):
    results = collect_dicts(traffic_forecast(spark, sample_tables))
    abs_error = {
        k: sum(abs(row[k] - row["actual"]) for row in results)
        for k in ("forecast", "baseline")
    }
    assert len(results) == 48
    assert abs_error["forecast"] <= 0.9 * abs_error["baseline"]


def test_forecast_ignores_outages_bursts_and_future_data(spark):
    start = midnight(FORECAST_FROM)
    normal_times = [
        start - days_ago * DAY + 9 * HOUR for days_ago in (1, 2, 4, 5, 6, 7, 8, 9)
    ] * 3
    burst_times = [start - DAY + 20 * HOUR] * 168
    future_times = [start + HOUR] * 5
    rows = [
        {"ts": str(ts)}
        for ts in (*normal_times, *burst_times, *future_times, 7, "junk")
    ]
    results = collect_dicts(
        traffic_forecast(spark, {"conn_log": create_log_df(spark, "conn_log", rows)})
    )

    results.sort(key=lambda row: row["hour_start"])
    assert [row["hour_start"] for row in results] == [
        to_utc_datetime(start + n * HOUR) for n in range(48)
    ]
    assert [row["actual"] for row in results] == [0, 5] + [0] * 46
    assert {row["baseline"] for row in results} == {1.0}
    expected = [3.0 if hour % 24 == 9 else 0.0 for hour in range(48)]
    assert [row["forecast"] for row in results] == pytest.approx(expected, rel=0.2)


def test_deviations_from_baseline_get_anomaly_score_and_reason(spark):
    baseline = {
        "id_orig_h": "camera",
        "id_resp_h": "vendor",
        "id_resp_p": "443",
        "orig_bytes": "900",
    }
    cases = {
        "usual": {},
        "peer": {"id_resp_h": "stranger"},
        "port": {"id_resp_p": "23"},
        "size": {"orig_bytes": "900000000"},
        "time": {"ts": str(SCORING_START + 12 * HOUR)},
        "burst": {"id_resp_p": "7"},
        "newcomer": {"id_orig_h": "laptop", "orig_bytes": "junk"},
        "roamer": {"id_orig_h": "proxy", "id_resp_h": "stranger"},
    }
    rows = [
        baseline | {"ts": str(SCORING_START - days_ago * DAY)}
        for days_ago in range(1, 51)
    ]
    rows += [rows[0] | {"id_resp_p": "7"}] * 500
    rows += [
        rows[0] | {"id_orig_h": "proxy", "id_resp_h": f"site{n}"} for n in range(50)
    ]
    rows += [
        baseline | {"ts": str(SCORING_START), "uid": uid} | overrides
        for uid, overrides in cases.items()
    ] * 2
    source = {"conn_log": create_log_df(spark, "conn_log", rows)}
    scores = collect_dicts(connection_anomaly_scores(spark, source))
    scores_by_uid = {row["uid"]: row for row in scores}

    assert len(scores) == len(cases)
    for feature in ("peer", "port", "size", "time"):
        assert scores_by_uid[feature]["reason"] == feature
        assert scores_by_uid[feature]["score"] > scores_by_uid["usual"]["score"] + 5
    assert scores_by_uid["burst"]["port_bits"] > scores_by_uid["usual"]["port_bits"] + 4
    assert scores_by_uid["roamer"]["score"] < scores_by_uid["peer"]["score"] - 3
    assert [uid for uid, row in scores_by_uid.items() if row["is_new_host"]] == [
        "newcomer"
    ]


def test_random_names_are_flagged_and_ordinary_ones_are_not(spark, sample_tables):
    # These DNS names and the host that queries them are synthetic.
    rng = Random(3)

    def generate_label(length: int) -> str:
        return "".join(rng.choices(string.ascii_lowercase + string.digits, k=length))

    expected_kinds = {f"{generate_label(16)}.example": "generated" for _ in range(50)}
    expected_kinds |= {
        f"{generate_label(50)}.t.relay.example": "tunnelling" for _ in range(50)
    }
    reverse_lookup = f"{generate_label(16)}.in-addr.arpa"
    rows = [
        {"query": name} for name in (*expected_kinds, reverse_lookup, "É.", ".", "a..b")
    ]
    synthetic_df = create_log_df(
        spark, "dns_log", rows, id_orig_h="infected", rcode_name="NOERROR"
    )
    source = {
        "dns_log": read_table(spark, sample_tables, "dns_log").union(synthetic_df)
    }
    scores = collect_dicts(generated_dns_name_scores(spark, source))

    kinds = {row["name"]: row["kind"] for row in scores if row["host"] == "infected"}
    assert len(kinds) == len(rows)
    assert sum(kinds[name] == kind for name, kind in expected_kinds.items()) >= 95
    website_flags = [row["flagged"] for row in scores if row["name"].startswith("www.")]
    assert website_flags and not any(website_flags)
    assert kinds[reverse_lookup] == "ordinary"
