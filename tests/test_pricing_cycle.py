"""Tests for the daily pricing optimization cycle."""

from datetime import date, timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest

from tests.comparison import assert_same_table, run_sql
from tests.support import at, create_df
from tickshelf.jobs import equivalent_sql
from tickshelf.jobs.broker.optimization import (
    aggregate_daily_turnover,
    pricing_optimization_cycle,
    reset_markups,
    fit_response_models,
    build_training_examples,
)
from tickshelf.jobs.broker.pricing import client_prices_by_rule
from tickshelf.jobs.markets.quotes import trades_with_prevailing_quote
from tickshelf.sources.datasets import read_dataset

FIRST_DAY = date(2023, 1, 1)
NUM_DAYS = 20
SEGMENT_DAY_KEYS = ["venue_id", "tier", "trade_date"]
OFFER_SCHEMA = "tier STRING, ts TIMESTAMP_NTZ, markup_bps DOUBLE, rival_bps DOUBLE, accepted BOOLEAN"


def true_accept_probability(markup, rival):
    return 1 / (1 + np.exp(0.3 * (markup - rival) - 0.5))


@pytest.fixture(scope="module")
def offers():
    """Generate synthetic offers with known acceptance probabilities."""
    rng = np.random.default_rng(4)
    count = 300 * NUM_DAYS
    markups, rivals = rng.normal(30, 5, (2, count))
    outcomes = rng.random(count) < true_accept_probability(markups, rivals)
    return [
        ("pro", at("2023-01-01") + timedelta(index % NUM_DAYS), *offer)
        for index, offer in enumerate(
            zip(markups.tolist(), rivals.tolist(), outcomes.tolist())
        )
    ]


@pytest.fixture(scope="module")
def business(spark):
    rows = [(FIRST_DAY + timedelta(day), 1, "pro", 5.0, 4.0) for day in range(NUM_DAYS)]
    schema = "trade_date DATE, venue_id LONG, tier STRING, rule_markup_bps DOUBLE, cost_bps DOUBLE"
    return create_df(spark, rows, schema)


def fit_models_from_offers(spark, offers, daily_df, other_venue_offers=()):
    rows = [
        *((1, *offer) for offer in offers),
        *((2, *offer) for offer in other_venue_offers),
    ]
    training_df = build_training_examples(
        create_df(spark, rows, f"venue_id LONG, {OFFER_SCHEMA}")
    )
    return fit_response_models(training_df, daily_df)


def test_rival_mean_uses_segment_offers_with_tier_fallback(spark, offers, business):
    shifted_offers = [
        (tier, ts, markup + 20, rival + 20, label)
        for tier, ts, markup, rival, label in offers
    ]
    for venue_offers, rival_mean in ((offers, 30), ([], 50)):
        last_day = max(
            fit_models_from_offers(spark, venue_offers, business, shifted_offers)
            .filter("venue_id = 1")
            .collect()
        )
        assert last_day.learned.rival_mean == pytest.approx(rival_mean, abs=0.6)


def test_search_range_covers_observed_markups(spark, offers, business):
    shifted_offers = [
        (tier, ts, markup + 2000, rival + 2000, label)
        for tier, ts, markup, rival, label in offers
    ]
    daily_df = business.join(
        fit_models_from_offers(spark, shifted_offers, business), SEGMENT_DAY_KEYS
    )
    assert (
        2000
        < max(reset_markups(daily_df, max_step_bps=2.0).collect()).target_bps
        < 2030
    )


def test_labeled_offers_are_used_or_have_exclusion_reason(spark):
    first, second, third = (at(f"2023-01-0{day}") for day in (1, 2, 3))
    cases = {
        (first, 5.0, None): (None, "no_rival_seen_yet"),
        (second, 0.0, 10.0): (-10.0, None),
        (second, -2.0, 20.0): (-22.0, None),
        (second, 1500.0, None): (1485.0, None),
        (third, 20.0, 2e9): (5.0, None),
        (third, None, None): (None, "unusable_markup"),
        (None, 3.0, 1.0): (2.0, "missing_time"),
    }
    offers_df = create_df(spark, [("pro", *case, True) for case in cases], OFFER_SCHEMA)
    actual = {
        x.markup_bps: (x.gap, x.unused_because)
        for x in build_training_examples(offers_df).collect()
    }
    assert actual == {case[1]: expected for case, expected in cases.items()}


def test_markups_converge_from_rule_baseline_to_true_optimum(spark, offers, business):
    models_df = fit_models_from_offers(spark, offers, business)
    daily_df = reset_markups(
        business.join(models_df, SEGMENT_DAY_KEYS), max_step_bps=2.0
    )
    markups = [row.markup_bps for row in daily_df.orderBy("trade_date").collect()]

    rivals = np.random.default_rng(5).normal(30, 5, 100_000)
    optimum = max(
        range(1, 101),
        key=lambda markup: (markup - 4)
        * true_accept_probability(markup, rivals).mean(),
    )
    assert markups[:4] == [5.0, 7.0, 9.0, 11.0]
    assert markups[-1] == pytest.approx(optimum, abs=1)


def test_daily_model_trains_only_on_prior_days(spark, offers, business):
    cutoff = at("2023-01-11")
    flipped = [(*offer[:-1], offer[-1] ^ (offer[1] >= cutoff)) for offer in offers]
    baseline, altered = (
        sorted(fit_models_from_offers(spark, rows, business).collect())[10]
        for rows in (offers, flipped)
    )

    assert baseline.trade_date == cutoff.date()
    assert tuple(baseline.learned) == pytest.approx(tuple(altered.learned))
    assert baseline.learned.slope == pytest.approx(-0.3, abs=0.04)
    assert baseline.held_out.slope == pytest.approx(-altered.held_out.slope)


def test_optimized_profit_exceeds_rule_profit_on_held_out_offers(
    spark, data_root, workspace
):
    data_dir = str(data_root / "sf0.01")
    daily_df = pricing_optimization_cycle(spark, data_dir, database=workspace.database)
    optimized_profit, rule_profit = (
        daily_df.dropna().groupBy().sum("optimized_profit", "rule_profit").first()
    )
    assert optimized_profit > 1.1 * rule_profit > 0

    segment_columns = ["venue_id", "tier"]
    optimized_df = daily_df.dropna(subset=[*segment_columns, "target_bps"])
    ordered_df = optimized_df.orderBy(*segment_columns, "trade_date")
    last_markups = {}
    for segment, history in groupby(
        ordered_df.collect(), lambda row: (row.venue_id, row.tier)
    ):
        markups = [row.markup_bps for row in history]
        assert all(
            abs(after - before) <= 2 + 1e-9 for before, after in pairwise(markups)
        )
        last_markups[segment] = markups[-1]

    rules_df = spark.read.parquet(f"{data_dir}/pricing_rules.parquet")
    proposed_df = spark.table(workspace.name("proposed_rules"))
    assert proposed_df.dtypes == rules_df.dtypes
    assert proposed_df.join(rules_df, "rule_id").isEmpty()
    assert {
        (row.venue_id, row.tier): row.markup_bps for row in proposed_df.collect()
    } == last_markups
    segment_count = (
        daily_df.dropna(subset="markup_bps").select(segment_columns).distinct().count()
    )
    without_rule_df = spark.table(workspace.name("unruled_segments"))
    assert without_rule_df.count() == segment_count - proposed_df.count() > 0


def test_daily_turnover_matches_trade_level_aggregation(spark, awkward_dir):
    expected_sql = f"""
        WITH dealt AS (
            SELECT t.ts::DATE AS trade_date, venue_id, tier, markup_bps,
                   t.price * amount AS notional, (ask - bid) / (ask + bid) * 10000 AS half_spread
            FROM trades t
            JOIN ({equivalent_sql(client_prices_by_rule)}) USING (seq)
            JOIN ({equivalent_sql(trades_with_prevailing_quote)}) USING (seq)
            WHERE t.symbol IS NOT NULL AND isfinite(amount) AND amount > 0
        )
        SELECT trade_date, venue_id, tier, count(*) AS trade_count, sum(notional) AS turnover,
               weighted_avg(markup_bps, notional) AS rule_markup_bps,
               weighted_avg(half_spread, notional) AS cost_bps
        FROM dealt GROUP BY ALL
    """
    names = ("trades", "quotes", "accounts", "pricing_rules")
    actual_df = aggregate_daily_turnover(
        *(read_dataset(spark, awkward_dir, name) for name in names)
    )
    assert_same_table(actual_df.toArrow(), run_sql(awkward_dir, expected_sql))


def test_metrics_are_finite_for_edge_case_input(spark, awkward_dir):
    rows = pricing_optimization_cycle(spark, awkward_dir).collect()

    assert len({row[:3] for row in rows}) == len(rows) > 0
    assert all(
        np.isfinite(metric) for row in rows for metric in row[3:] if metric is not None
    )
