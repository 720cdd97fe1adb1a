"""Job tests on small sample datasets with hand-calculated expected results."""

import logging
from datetime import date, timedelta

import pytest

from tests.support import at, write_datasets
from tickshelf.jobs.broker.closing import restate_closed_days
from tickshelf.jobs.broker.pricing import best_markup_backtest
from tickshelf.jobs.broker.profit import account_realized_pnl, daily_broker_pnl
from tickshelf.jobs.feeds.arrivals import commit_lag_by_venue, feed_commit_log


def make_trade(seq, ts, side="buy", amount=1.0, price=1.0, **overrides):
    fields = {
        "seq": seq,
        "ts": ts and at(ts),
        "side": side,
        "amount": amount,
        "price": price,
    }
    return fields | {"symbol": "EURO", "account_id": 1, "venue_id": 1} | overrides


TRADES = [
    make_trade(1, "2023-01-02 09:00", "buy", 10.0, 100.0),
    make_trade(2, "2023-01-02 10:00", "buy", 10.0, 110.0),
    make_trade(3, "2023-01-03 09:00", "sell", 15.0, 120.0),
    make_trade(4, "2023-01-04 09:00", "buy", 1.0, 90.0),
]
ACCOUNTS = [{"account_id": 1, "tier": "pro"}]


@pytest.fixture
def run(spark, tmp_path, empty_dir):
    def run_job(job, options=None, **datasets):
        data_dir = write_datasets(tmp_path, like=empty_dir, **datasets)
        return sorted(map(tuple, job(spark, data_dir, **(options or {})).collect()))

    return run_job


def test_broker_pnl_marks_opposite_position_to_closing_price(run):
    # The broker's end-of-day cash balances are 2100, 300 and 390.
    assert run(daily_broker_pnl, trades=TRADES) == [
        ("EURO", date(2023, 1, 2), 2, -20, 110, -100, -100),
        ("EURO", date(2023, 1, 3), 1, -5, 120, -300, -200),
        ("EURO", date(2023, 1, 4), 1, -6, 90, -150, 150),
    ]


def test_realized_pnl_uses_fifo_matching(run):
    assert run(account_realized_pnl, trades=TRADES) == [
        (1, "EURO", 15, 10 * 20 + 5 * 10, 6)
    ]


def test_backtest_wins_offers_only_when_markup_is_below_competitor(run):
    offers = [
        {
            "offer_id": offer_id,
            "account_id": 1,
            "mid": 10_000.0,
            "amount": amount,
            "rival_bps": rival_bps,
        }
        for offer_id, (amount, rival_bps) in enumerate(
            [(1.0, 2.0), (2.0, 2.5), (1.0, 9.0)]
        )
    ]
    assert run(
        best_markup_backtest, {"max_bps": 3}, price_offers=offers, accounts=ACCOUNTS
    ) == [
        ("pro", 1, 3, 4.0, False),
        ("pro", 2, 2, 6.0, True),
        ("pro", 3, 1, 3.0, False),
    ]


def test_commit_log_classifies_batches_by_required_write_operation(run):
    feed = [
        *(TRADES[3] | {"batch_no": 1}, make_trade(5, None, batch_no=1)),
        *[
            make_trade(6, "2023-01-05", batch_no=2),
            make_trade(7, "2023-02-01", batch_no=2),
        ]
        * 2,
        *(
            make_trade(8, "2023-02-01", batch_no=3),
            make_trade(9, "2023-02-02", batch_no=3),
        ),
    ]
    assert run(feed_commit_log, trades=TRADES, trade_feed=feed) == [
        (1, 2, 0, 0, "none", 0, 0, 4),
        (2, 4, 2, 0, "append", 2, 1, 6),
        (3, 2, 2, 1, "merge", 1, 0, 8),
    ]


def test_commit_lag_reorders_only_trades_with_lateness_within_lag(run):
    seconds_late = [0, 0, 2, 2.000001, 10, 11]
    timestamps = [
        str(at("2023-01-02 09:00") - timedelta(seconds=delay)) for delay in seconds_late
    ]
    actual = run(
        commit_lag_by_venue,
        trades=[make_trade(seq, ts) for seq, ts in enumerate(timestamps)],
    )
    intermediate_rows = [(1, lag, 6, 2, 2) for lag in range(3, 10)]
    assert actual == [(1, 2, 6, 1, 3), *intermediate_rows, (1, 10, 6, 3, 1)]


def test_restates_only_days_with_late_or_corrected_trades(run, caplog):
    corrections = [
        {"correction_id": 1, "trade_seq": 3, "new_price": 120.0},
        {"correction_id": 2, "trade_seq": 4, "new_amount": 0.0},
    ]
    rule = {"rule_id": 1, "valid_from": at("2023-01-02 10:00"), "markup_bps": 100.0}
    with caplog.at_level(logging.INFO, logger="tickshelf"):
        actual = run(
            restate_closed_days,
            trades=TRADES,
            trade_feed=[
                make_trade(5, "2023-01-02 11:00", "sell", 2.0, 105.0, batch_no=1)
            ],
            trade_corrections=corrections,
            accounts=ACCOUNTS,
            pricing_rules=[rule],
        )
    # On the first day the close moves from 110 to 105, and the 9:00 trade precedes the 1% rule.
    assert actual == [
        (
            date(2023, 1, 2),
            1,
            "pro",
            2,
            pytest.approx(-100 + 11),
            3,
            pytest.approx(-50 + 61 + 2.1),
        ),
        (date(2023, 1, 3), 1, "pro", 1, pytest.approx(18), 1, pytest.approx(18)),
        (date(2023, 1, 4), 1, "pro", 1, pytest.approx(0.9), 0, 0.0),
    ]
    assert "Restating 2 of 3 days" in caplog.messages
