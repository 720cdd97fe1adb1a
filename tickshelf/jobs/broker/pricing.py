"""Client markups: rule-based pricing and backtesting of alternative markups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lead,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tickshelf.functions.numbers import clamp, is_finite, is_positive
from tickshelf.jobs.market_data import with_tier
from tickshelf.plans.lookups import fits_broadcast, lookup_join
from tickshelf.plans.sharing import checkpoint
from tickshelf.sources.datasets import read_dataset

BPS = 10_000

# The column sets a rule can be scoped to, from highest to lowest precedence.
_SCOPES = (("venue_id", "tier"), ("venue_id",), ("tier",), ())


def client_prices_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buy and sell's client price from the rule matching its venue, tier and time."""
    trades = (
        read_dataset(spark, data_dir, "trades")
        .filter(
            col("ts").isNotNull()
            & is_positive("price")
            & col("side").isin("buy", "sell")
        )
        .select("seq", "ts", "price", "side", "venue_id", "account_id")
    )
    trades_with_tier = with_tier(trades, read_dataset(spark, data_dir, "accounts"))
    client_price = (col("price") * col("price_factor")).alias("client_price")
    trades_with_rule = RuleBook(read_dataset(spark, data_dir, "pricing_rules")).apply(
        trades_with_tier
    )
    return trades_with_rule.select("seq", "tier", "rule_id", "markup_bps", client_price)


class RuleBook:
    """Pricing rules, prepared once for reuse across batches of trades.

    The most specific scope takes precedence, then the latest ``valid_from``, then the highest id.
    Rules within a scope are converted to non-overlapping validity intervals, so a trade matches at
    most one per scope. The joins never fan out, and no shuffle is needed to rank the matches.
    """

    def __init__(self, rules: DataFrame) -> None:
        scope_window = Window.partitionBy("venue_id", "tier").orderBy(
            "valid_from", "rule_id"
        )
        markup = col("markup_bps") / BPS
        factor = when(col("side") == "buy", 1 + markup).otherwise(1 - markup)
        self._terms = checkpoint(
            rules.withColumn("valid_to", lead("valid_from").over(scope_window))
            .withColumn("side", explode(lit(["buy", "sell"])))
            .withColumn(
                "rule", struct("rule_id", "markup_bps", factor.alias("price_factor"))
            )
        )
        self._fits = fits_broadcast(self._terms)

    def apply(self, trades: DataFrame) -> DataFrame:
        """Add each trade's ``rule_id``, ``markup_bps`` and ``price_factor``, if a rule matches."""
        ts, valid_to = col("ts"), col("valid_to")
        is_effective = (col("valid_from") <= ts) & (valid_to.isNull() | (ts < valid_to))
        rule_cols = [f"_rule{rank}" for rank in range(len(_SCOPES))]
        joined = trades
        for rule_col, scope in zip(rule_cols, _SCOPES):
            scope_rules = self._terms.filter(
                (col("venue_id").isNotNull() == ("venue_id" in scope))
                & (col("tier").isNotNull() == ("tier" in scope))
            ).select(
                "side", *scope, "valid_from", "valid_to", col("rule").alias(rule_col)
            )
            join_keys = ["side", *scope]
            joined = lookup_join(
                joined,
                scope_rules,
                join_keys,
                condition=is_effective,
                broadcast=self._fits,
            )
            joined = joined.drop("valid_from", "valid_to")
        return joined.withColumn("_rule", coalesce(*rule_cols)).select(
            *trades.columns, "_rule.*"
        )


def best_markup_backtest(
    spark: SparkSession, data_dir: str, *, max_bps: int = 100
) -> DataFrame:
    """Backtest every integer markup on each tier's offers, assuming clients pick the cheaper broker.

    Each offer is counted once, under the highest candidate markup that undercuts the competitor.
    A candidate's totals are then a cumulative sum in descending markup order, which avoids a cross
    join of offers and candidates.
    """
    offers = (
        read_dataset(spark, data_dir, "price_offers")
        .filter(is_finite("rival_bps") & is_positive("mid") & is_positive("amount"))
        .select(
            "account_id",
            (ceil(clamp("rival_bps", 1, max_bps + 1)) - 1)
            .cast("int")
            .alias("trial_bps"),
            (col("mid") * col("amount")).alias("value"),
        )
    )
    totals_by_markup = (
        with_tier(offers, read_dataset(spark, data_dir, "accounts"))
        .groupBy("tier", "trial_bps")
        .agg(
            struct(count("*").alias("offers"), F.sum("value").alias("value")).alias(
                "total"
            )
        )
    )
    total = col("totals")[col("trial_bps")]
    cumulative_window = Window.partitionBy("tier").orderBy(desc("trial_bps"))
    won_value = zeroifnull(F.sum(total["value"]).over(cumulative_window))
    rank_window = Window.partitionBy("tier").orderBy(desc("revenue"), "trial_bps")
    return (
        totals_by_markup.groupBy("tier")
        .agg(
            map_from_entries(collect_list(struct("trial_bps", "total"))).alias("totals")
        )
        .withColumn("trial_bps", explode(sequence(lit(1), lit(max_bps))))
        .select(
            "tier",
            "trial_bps",
            zeroifnull(F.sum(total["offers"]).over(cumulative_window)).alias(
                "won_offers"
            ),
            (won_value * col("trial_bps") / BPS).alias("revenue"),
        )
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )
