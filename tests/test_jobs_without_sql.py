"""Tests for jobs with no SQL equivalent: estimates, iterative methods, models and file counts."""

import logging
import math
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.brute_force import assert_is_k_means_solution, compute_sigma_clip_stats
from tests.comparison import run_sql
from tests.support import at, create_df
from tickshelf.jobs import all_jobs, equivalent_sql
from tickshelf.jobs.broker.acceptance import (
    learn_offer_acceptance,
    score_offers,
    train_acceptance_model,
)
from tickshelf.jobs.markets.models import cluster_symbol_activity
from tickshelf.jobs.markets.sketches import (
    approx_partition_cardinality,
    approx_price_quantiles,
)
from tickshelf.jobs.sensors.levels import (
    approx_sensor_delay_quantiles,
    sensor_clipped_baseline,
)
from tickshelf.jobs.storage.changes import compact_appended_partitions
from tickshelf.jobs.storage.statements import DEFAULT_STATEMENTS, serve_sql_statements
from tickshelf.jobs.streams.upkeep import stream_side_table_upkeep

JOBS = {name: job for name, job in all_jobs().items() if not equivalent_sql(job)}

# These jobs return a fixed number of rows regardless of the input.
FIXED_ROW_COUNTS = {"serve_sql_statements": 6, "stream_side_table_upkeep": 4}


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


def select(data_dir, query):
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def assert_is_quantile(estimate, values, quantile, tolerance):
    values = np.array(values)
    assert estimate in values
    assert (values <= estimate).mean() >= quantile - tolerance
    assert (values < estimate).mean() <= quantile + tolerance


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_results(spark, empty_dir, name):
    rows = JOBS[name](spark, empty_dir).collect()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    assert not any(metric for row in rows for metric in row[1:])


def test_sql_statements_match_full_scan_and_prune_partitions(spark, data_dir):
    actual = {
        row.statement: row for row in serve_sql_statements(spark, data_dir).collect()
    }
    trades_cte = "WITH trades AS (FROM main.trades WHERE ts IS NOT NULL) "
    for name, statement in DEFAULT_STATEMENTS.items():
        assert [actual[name][1:5]] == select(data_dir, trades_cte + statement)
    for name in ("symbol", "ends"):
        from_clause = DEFAULT_STATEMENTS[name].partition("FROM")[2]
        months_sql = f"SELECT DISTINCT date_trunc('month', ts) FROM {from_clause}"
        assert actual[name].partitions_read == len(
            select(data_dir, trades_cte + months_sql)
        )
    assert [
        actual[name].partitions_read for name in ("range", "hour", "returning")
    ] == [3, 1, 2]


def test_side_tables_follow_main_table_retention_and_are_compacted(spark, awkward_dir):
    expected_counts = select(
        awkward_dir,
        """WITH received AS (
               FROM trades UNION BY NAME FROM trade_feed ANTI JOIN trades USING (seq, ts)),
           stored AS (FROM received WHERE ts IS NOT NULL),
           first AS (SELECT min(seq) FROM stored WHERE ts >= '2023-03-01'),
           entries AS (
               SELECT 'quarantine', seq::TEXT, seq >= (FROM first) FROM received WHERE ts IS NULL
               UNION SELECT 'corrections', correction_id::TEXT, trade_seq >= (FROM first)
                     FROM trade_corrections
               UNION SELECT 'index', strftime(ts, '%Y%m') || symbol, ts >= '2023-03-01' FROM stored
               UNION SELECT 'dictionary', symbol, true FROM stored)
           SELECT side, count(entry), count(entry) FILTER (stays)
           FROM entries AS named(side, entry, stays) GROUP BY side""",
    )
    actual = stream_side_table_upkeep(spark, awkward_dir).collect()

    assert sorted(row[:3] for row in actual) == sorted(expected_counts)
    assert all(row.file_count == 1 + (row.side_table == "index") for row in actual)
    assert all(row.byte_count > 0 for row in actual)


def test_acceptance_probability_varies_by_tier(spark):
    limits = {"retail": 10, "pro": -10, "active": 5, None: -5}
    schema = "tier STRING, markup_bps DOUBLE, rival_bps DOUBLE, amount DOUBLE, accepted BOOLEAN"
    # Synthetic offers with markups far above the typical range.
    offers = [
        (tier, 500.0 + gap, 500.0, 1.0, gap < limit)
        for tier, limit in limits.items()
        for gap in range(-20, 21)
    ]
    model = train_acceptance_model(create_df(spark, offers, schema))
    zero_gap_df = create_df(
        spark, [(tier, 500.0, 500.0, 1.0, None) for tier in [*limits, "new"]], schema
    )
    scored = score_offers(model, zero_gap_df).orderBy("accept_chance").collect()
    assert [row.tier for row in scored] == ["pro", None, "new", "active", "retail"]
    assert scored[0].accept_chance < 0.1 and scored[-1].accept_chance > 0.9


def test_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = select(
        data_dir,
        """SELECT symbol, date_trunc('month', ts)::TIMESTAMP, list(price) FROM trades
           WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) GROUP BY ALL""",
    )
    actual = approx_price_quantiles(spark, data_dir).collect()

    for row, (symbol, month, prices) in zip(
        sorted(actual), sorted(groups), strict=True
    ):
        assert row[:3] == (symbol, month, len(prices))
        for estimate, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert_is_quantile(estimate, prices, quantile, tolerance=0.002)


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    hourly_delays = select(
        data_dir,
        """SELECT date_trunc('hour', measured_at),
                  list(epoch_us(received_at) - epoch_us(measured_at))
           FROM (SELECT DISTINCT * FROM sensor_readings)
           WHERE measured_at IS NOT NULL AND received_at IS NOT NULL GROUP BY ALL""",
    )
    actual = approx_sensor_delay_quantiles(spark, data_dir).collect()

    for row, (hour, delays) in zip(sorted(actual), sorted(hourly_delays), strict=True):
        assert row[:3] == (
            hour,
            len(delays),
            sum(delay > 10_000_000 for delay in delays),
        )
        assert_is_quantile(row.p50_micros, delays, 0.5, tolerance=0.001)
        assert_is_quantile(row.p99_micros, delays, 0.99, tolerance=0.001)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts = select(
        data_dir,
        """SELECT unit, date_trunc(unit, ts)::TIMESTAMP, count(*),
                  count(DISTINCT symbol), count(DISTINCT account_id)
           FROM (SELECT unnest(['day', 'month', 'year']) AS unit, * FROM trades)
           WHERE ts IS NOT NULL GROUP BY ALL""",
    )
    actual = approx_partition_cardinality(spark, data_dir).collect()

    for row, expected in zip(sorted(actual), sorted(exact_counts), strict=True):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.03)


def test_clipped_baselines_match_reference_implementation(spark, data_dir):
    series = select(
        data_dir,
        """SELECT sensor, list(temperature) FROM (SELECT DISTINCT * FROM sensor_readings)
           WHERE sensor IS NOT NULL AND isfinite(temperature) GROUP BY sensor""",
    )
    actual = sensor_clipped_baseline(spark, data_dir).collect()

    for row, (sensor, temperatures) in zip(sorted(actual), sorted(series), strict=True):
        assert row.sensor == sensor
        assert list(row[1:]) == pytest.approx(
            compute_sigma_clip_stats(temperatures), rel=1e-10
        )


def test_activity_clusters_are_a_k_means_solution(spark, data_dir):
    symbols = select(
        data_dir,
        """SELECT symbol, list(hour(ts)) FROM trades WHERE symbol IS NOT NULL AND ts IS NOT NULL
           GROUP BY symbol HAVING count(*) >= 20 ORDER BY symbol""",
    )
    counts = np.array([np.bincount(hours, minlength=24) for _, hours in symbols])
    actual = sorted(cluster_symbol_activity(spark, data_dir).collect())

    assert [row[:3] for row in actual] == [
        (symbol, by_hour.sum(), by_hour.argmax())
        for (symbol, _), by_hour in zip(symbols, counts)
    ]
    assert {row.cluster_no for row in actual} == {0, 1, 2}
    assert_is_k_means_solution(counts / counts.sum(axis=1, keepdims=True), actual)


def test_compaction_reports_row_and_file_counts_per_partition(spark, awkward_dir):
    expected = select(
        awkward_dir,
        """SELECT date_trunc('month', ts)::TIMESTAMP, count(*), sum(fed)::BIGINT, sum(fed) > 0
           FROM (SELECT seq, ts, 0 AS fed FROM trades
                 UNION SELECT seq, ts, 1 FROM trade_feed ANTI JOIN trades USING (seq, ts))
           WHERE ts IS NOT NULL GROUP BY ALL""",
    )
    actual = sorted(compact_appended_partitions(spark, awkward_dir).collect())

    assert [row[:4] for row in actual] == sorted(expected)
    assert all(
        row.files_after == row.files_before for row in actual if not row.compacted
    )
    assert any(row.files_after < row.files_before for row in actual)


def test_acceptance_model_predicts_held_out_offers(spark, data_root, tmp_path, caplog):
    data_dir = data_root / "sf0.01"
    with caplog.at_level(logging.INFO, logger="tickshelf"):
        probabilities = dict(learn_offer_acceptance(spark, str(data_dir)).collect())
    held_out = select(
        data_dir, "SELECT offer_id, accepted FROM price_offers WHERE ts >= '2023-03-01'"
    )
    [(base_rate,)] = select(
        data_dir, "SELECT avg(accepted::INT) FROM price_offers WHERE ts < '2023-03-01'"
    )

    def log_loss(predict):
        outcomes = [
            (predict(offer_id), label)
            for offer_id, label in held_out
            if label is not None
        ]
        return -np.mean(
            [math.log(prob if label else 1 - prob) for prob, label in outcomes]
        )

    assert probabilities.keys() == dict(held_out).keys()
    assert log_loss(probabilities.get) < 0.7 * log_loss(lambda offer_id: base_rate)
    assert caplog.records[-1].args[-1] == pytest.approx(log_loss(probabilities.get))

    copy_with_later_outcomes_flipped(data_dir, tmp_path)
    assert dict(learn_offer_acceptance(spark, str(tmp_path)).collect()) == probabilities


def copy_with_later_outcomes_flipped(source: Path, target: Path) -> None:
    offers = pq.read_table(source / "price_offers.parquet")
    flipped = pc.xor(
        offers["accepted"], pc.greater_equal(offers["ts"], at("2023-03-01"))
    )
    offers = offers.drop_columns("accepted").append_column("accepted", flipped)
    pq.write_table(offers, target / "price_offers.parquet")
    pq.write_table(
        pq.read_table(source / "accounts.parquet"), target / "accounts.parquet"
    )


def test_scores_all_held_out_offers_including_edge_cases(spark, awkward_dir):
    held_out = select(
        awkward_dir, "SELECT offer_id FROM price_offers WHERE ts >= '2023-03-01'"
    )
    actual = learn_offer_acceptance(spark, awkward_dir).collect()

    assert sorted(row[:1] for row in actual) == sorted(held_out)
    assert all(0 < row.accept_chance < 1 for row in actual)


def test_probability_defaults_to_half_without_training_data(spark, awkward_dir):
    actual = learn_offer_acceptance(spark, awkward_dir, score_from="2000").collect()
    assert {row.accept_chance for row in actual} == {0.5}
