"""Daily pricing optimization: fit client response models, update markups and evaluate them.

For each day and segment (a venue and client tier pair):

1. Model the acceptance probability as a function of markup, using offers from earlier days.
   Segments with few offers are partially pooled with the same tier across all venues.
2. Search the integer markups in the range offered so far for the highest expected margin over the
   segment's hedging cost, and move the previous day's markup a bounded step towards it. The
   initial markups come from the pricing rules in effect.
3. Compare the new markup with the rule-based markup on that day's trades. This uses a held-out
   model, fitted only to offers from that day onwards, none of which influenced the new markup.

The response model depends only on a few sufficient statistics, so the models for all days are
computed from running totals in a single pass, without rescanning the history for each day.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    arrays_zip,
    asc_nulls_last,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    date_add,
    desc,
    exp,
    floor,
    greatest,
    inline,
    last,
    lit,
    log,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from tickshelf.functions.numbers import clamp
from tickshelf.functions.times import start_of_day, utc_date
from tickshelf.jobs.broker.pricing import BPS, RuleBook
from tickshelf.jobs.market_data import (
    filter_trades_with_volume,
    filter_valid_quotes,
    with_tier,
)
from tickshelf.operators.asof import asof_join
from tickshelf.operators.latest import last_per_key
from tickshelf.operators.numbering import number_rows
from tickshelf.plans.lookups import lookup_join
from tickshelf.plans.sharing import checkpoint
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import read_dataset
from tickshelf.tables.side_tables import save_report

_SEGMENT_KEYS = ["venue_id", "tier"]
# A response model needs at least this many accepted offers, and as many declined ones.
_MIN_OUTCOMES = 10
# Maximum effective sample size that the pooled tier-level offers add to a segment's model.
_TIER_WEIGHT = 200


def pricing_optimization_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    max_step_bps: float = 2.0,
    implausible_bps: float = BPS,
) -> DataFrame:
    """Optimize markups daily by venue and tier, and compare the profit with rule-based pricing.

    Returns one row per segment and day. Profits are expected values that treat the day's turnover
    as the volume offered; they are null where too few held-out offers remain. The final markups
    are written to ``proposed_rules``, with the ``pricing_rules`` schema. A rule cannot target an
    unknown venue or tier, so the markups of those segments are written to ``unruled_segments``.
    Labeled offers that are unusable for training are written to ``unused_offers``, with the reason.

    Args:
        max_step_bps: Maximum daily change in a segment's markup.
        implausible_bps: Absolute markup at or above which a value is invalid. An invalid broker
            markup excludes the offer; an invalid competitor markup is treated as missing.
    """
    trades, quotes, offers, accounts, rules = (
        read_dataset(spark, data_dir, name)
        for name in ("trades", "quotes", "price_offers", "accounts", "pricing_rules")
    )
    daily_turnover = checkpoint(
        aggregate_daily_turnover(trades, quotes, accounts, rules)
    )
    offers = offers.join(
        read_dataset(spark, data_dir, "offer_venues"), "offer_id", "left"
    )
    examples = build_training_examples(with_tier(offers, accounts), implausible_bps)
    models = checkpoint(fit_response_models(examples, daily_turnover))
    segment_days = lookup_join(daily_turnover, models, [*_SEGMENT_KEYS, "trade_date"])
    evaluation = checkpoint(evaluate_markups(reset_markups(segment_days, max_step_bps)))

    markups = evaluation.select("trade_date", *_SEGMENT_KEYS, "markup_bps").dropna(
        subset="markup_bps"
    )
    latest_markups = last_per_key(markups, _SEGMENT_KEYS, ["trade_date"])
    first_id = (rules.agg(F.max("rule_id")).first()[0] or 0) + 1
    reports = {
        "proposed_rules": _to_pricing_rules(latest_markups.dropna(), first_id),
        "unruled_segments": latest_markups.filter(
            col("venue_id").isNull() | col("tier").isNull()
        ),
        "unused_offers": examples.select("offer_id", "unused_because").dropna(),
    }
    workspace = Workspace.open(spark, database)
    for name, report in reports.items():
        save_report(workspace.name(name), report)
    return evaluation


def aggregate_daily_turnover(
    trades: DataFrame, quotes: DataFrame, accounts: DataFrame, rules: DataFrame
) -> DataFrame:
    """Aggregate daily turnover per segment, with notional-weighted rule markup and hedging cost.

    A trade's hedging cost is assumed to be half the spread of the prevailing quote.
    """
    valid_trades = (
        filter_trades_with_volume(trades)
        .filter(col("side").isin("buy", "sell"))
        .withColumn("notional", col("price") * col("amount"))
        .select("seq", "ts", "symbol", "side", "account_id", "venue_id", "notional")
    )
    half_spread = (col("ask") - col("bid")) / (col("ask") + col("bid")) * BPS
    trades_with_cost = asof_join(
        valid_trades, filter_valid_quotes(quotes), ["symbol"], {"cost_bps": half_spread}
    )

    def weighted_mean(column: str) -> Column:
        weight = when(col(column).isNotNull(), col("notional"))
        return try_divide(F.sum(weight * col(column)), F.sum(weight))

    return (
        RuleBook(rules)
        .apply(with_tier(trades_with_cost, accounts))
        .groupBy(utc_date("ts").alias("trade_date"), *_SEGMENT_KEYS)
        .agg(
            F.count("*").alias("trade_count"),
            F.sum("notional").alias("turnover"),
            weighted_mean("markup_bps").alias("rule_markup_bps"),
            weighted_mean("cost_bps").alias("cost_bps"),
        )
    )


def build_training_examples(
    offers: DataFrame, implausible_bps: float = BPS
) -> DataFrame:
    """Return labeled offers with their markup ``gap`` to the competitor, or ``unused_because``.

    A missing competitor markup is imputed with the tier's mean for that day, forward-filled from
    the most recent earlier day if necessary. ``rival_bps`` itself stays null.
    """

    def null_if_implausible(column: str) -> Column:
        return when(F.abs(column) < implausible_bps, col(column))

    offers = offers.withColumns(
        {"trade_date": utc_date("ts"), "rival_bps": null_if_implausible("rival_bps")}
    )
    fill_window = Window.partitionBy("tier").orderBy(asc_nulls_last("trade_date"))
    daily_rival_means = checkpoint(
        offers.groupBy("tier", "trade_date")
        .agg(avg("rival_bps").alias("usual_rival"))
        .withColumn(
            "usual_rival", last("usual_rival", ignorenulls=True).over(fill_window)
        )
    )
    exclusion_reason = (
        when(col("ts").isNull(), "missing_time")
        .when(null_if_implausible("markup_bps").isNull(), "unusable_markup")
        .when(col("gap").isNull(), "no_rival_seen_yet")
    )
    return (
        lookup_join(
            offers.filter(col("accepted").isNotNull()),
            daily_rival_means,
            ["tier", "trade_date"],
        )
        .withColumn("gap", col("markup_bps") - coalesce("rival_bps", "usual_rival"))
        .withColumn("unused_because", exclusion_reason)
    )


def fit_response_models(examples: DataFrame, segment_days: DataFrame) -> DataFrame:
    """Fit a ``learned`` and a ``held_out`` model for each segment and day in ``segment_days``.

    ``learned`` uses only offers before that day; ``held_out`` uses only offers from that day on.
    """
    accepted = col("accepted")
    rival_bps = col("rival_bps")
    gap = col("gap")
    stat_cols = {
        "won": accepted.cast("double"),
        "lost": (~accepted).cast("double"),
        "won_gaps": when(accepted, gap),
        "lost_gaps": when(~accepted, gap),
        "gap_squares": gap * gap,
        "known_rivals": rival_bps.isNotNull().cast("double"),
        "rivals": rival_bps,
        "rival_squares": rival_bps * rival_bps,
        "least_markup": floor("markup_bps"),
        "greatest_markup": ceil("markup_bps"),
    }
    min_max_funcs = {"least_markup": F.min, "greatest_markup": F.max}
    aggregates = {name: min_max_funcs.get(name, F.sum)(name) for name in stat_cols}
    daily_stats = checkpoint(
        examples.filter(col("unused_because").isNull())
        .withColumns(stat_cols)
        .unionByName(
            segment_days.select(*_SEGMENT_KEYS, "trade_date"), allowMissingColumns=True
        )
        .groupBy(*_SEGMENT_KEYS, "trade_date")
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )

    def pool_stats(day_order: Column, frame_end: int) -> Column:
        window = Window.orderBy(day_order).rangeBetween(
            Window.unboundedPreceding, frame_end
        )
        segment_window = window.partitionBy(*_SEGMENT_KEYS)
        tier_window = window.partitionBy("tier")
        tier_offer_count = aggregates["won"].over(tier_window) + aggregates[
            "lost"
        ].over(tier_window)
        pooling_weight = _TIER_WEIGHT / greatest(tier_offer_count, lit(_TIER_WEIGHT))
        stats = {
            name: zeroifnull(agg.over(segment_window))
            + pooling_weight * agg.over(tier_window)
            for name, agg in aggregates.items()
        }
        stats |= {name: aggregates[name].over(tier_window) for name in min_max_funcs}
        return struct(*(value.alias(name) for name, value in stats.items()))

    model_stats = {
        "learned": pool_stats(col("_day"), -1),
        "held_out": pool_stats(desc("_day"), 0),
    }
    return (
        daily_stats.withColumn("_day", unix_date("trade_date"))
        .withColumns(model_stats)
        .select(
            *_SEGMENT_KEYS,
            "trade_date",
            *(_fit_logistic_model(col(name)).alias(name) for name in model_stats),
        )
    )


def reset_markups(segment_days: DataFrame, max_step_bps: float) -> DataFrame:
    """Add ``markup_bps``: the previous day's markup, moved a bounded step towards the optimum."""
    segment_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy("trade_date")
    prior_days_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)

    def score_markup(markup: Column) -> Column:
        margin = _accept_probability(col("learned"), markup) * (
            markup - col("usual_cost_bps")
        )
        return struct(margin.alias("margin"), markup.cast("double").alias("markup"))

    candidates = transform(
        sequence("learned.least_markup", "learned.greatest_markup"), score_markup
    )
    daily_targets = segment_days.withColumn(
        "usual_cost_bps", zeroifnull(avg("cost_bps").over(prior_days_window))
    ).withColumn(
        "target_bps", when(col("learned").isNotNull(), array_max(candidates)["markup"])
    )

    def append_next_markup(acc: Column, day: Column) -> Column:
        # Fall back to the rule-based markup until a model provides a target.
        current = coalesce(try_element_at(acc, lit(-1)), day["rule_markup_bps"])
        clamped = clamp(
            day["target_bps"], current - max_step_bps, current + max_step_bps
        )
        markup = when(day["target_bps"].isNull(), day["rule_markup_bps"]).otherwise(
            clamped
        )
        return array_append(acc, markup)

    # A segment has one row per day, so the collected array is bounded by the number of days.
    value_cols = [
        name
        for name in daily_targets.columns
        if name not in ("trade_date", *_SEGMENT_KEYS)
    ]
    segment_histories = daily_targets.groupBy(*_SEGMENT_KEYS).agg(
        sort_array(collect_list(struct("trade_date", *value_cols))).alias("day")
    )
    markups = aggregate("day", array().cast("array<double>"), append_next_markup)
    return (
        segment_histories.withColumn("markup_bps", markups)
        .select(*_SEGMENT_KEYS, inline(arrays_zip("day", "markup_bps")))
        .select(*_SEGMENT_KEYS, "day.*", "markup_bps")
    )


def evaluate_markups(segment_days: DataFrame) -> DataFrame:
    """Estimate the profit of the optimized and rule-based markups using the held-out model."""

    def expected_profit(markup: Column) -> Column:
        margin = markup - coalesce("cost_bps", "usual_cost_bps")
        return (
            col("turnover")
            * _accept_probability(col("held_out"), markup)
            * margin
            / BPS
        )

    return segment_days.select(
        "trade_date",
        *_SEGMENT_KEYS,
        "trade_count",
        "turnover",
        "cost_bps",
        "rule_markup_bps",
        "target_bps",
        "markup_bps",
        _accept_probability(col("learned"), col("markup_bps")).alias("accept_chance"),
        expected_profit(col("rule_markup_bps")).alias("rule_profit"),
        expected_profit(col("markup_bps")).alias("optimized_profit"),
    )


def _fit_logistic_model(stats: Column) -> Column:
    """Fit a logistic model of acceptance on the markup gap, using linear discriminant analysis."""
    won, lost = (
        when(stats[name] >= _MIN_OUTCOMES, stats[name]) for name in ("won", "lost")
    )
    count = won + lost
    won_mean = stats["won_gaps"] / won
    lost_mean = stats["lost_gaps"] / lost
    variance = (stats["gap_squares"] - won * won_mean**2 - lost * lost_mean**2) / (
        count - 2
    )
    slope = try_divide(won_mean - lost_mean, variance)
    rival_mean, rival_mean_square = (
        try_divide(stats[name], stats["known_rivals"])
        for name in ("rivals", "rival_squares")
    )
    rival_variance = greatest(rival_mean_square - rival_mean**2, lit(0.0))
    model = struct(
        (log(won / lost) - slope * (won_mean + lost_mean) / 2).alias("intercept"),
        slope.alias("slope"),
        rival_mean.alias("rival_mean"),
        rival_variance.alias("rival_variance"),
        *(stats[name].alias(name) for name in ("least_markup", "greatest_markup")),
    )
    return when((variance > 0) & rival_mean.isNotNull(), model)


def _accept_probability(model: Column, markup: Column) -> Column:
    """Estimate the acceptance probability given only the competitor markup's mean and variance.

    This is the probit approximation to the mean of a logistic function of a normal variable.
    """
    logit = model["intercept"] + model["slope"] * (markup - model["rival_mean"])
    logit_scale = sqrt(1 + math.pi / 8 * model["slope"] ** 2 * model["rival_variance"])
    return 1 / (1 + exp(-logit / logit_scale))


def _to_pricing_rules(latest_markups: DataFrame, first_id: int) -> DataFrame:
    """Convert each known segment's latest markup to a pricing rule effective the following day."""
    valid_from = start_of_day(date_add("trade_date", 1)).alias("valid_from")
    numbered = number_rows(
        latest_markups, ["venue_id"], "rule_id", first=first_id, ties=["tier"]
    )
    return numbered.select("rule_id", *_SEGMENT_KEYS, valid_from, "markup_bps")
