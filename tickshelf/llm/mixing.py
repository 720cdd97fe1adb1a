"""Weighted mixing of corpus sources into shuffled shards of fixed-length blocks.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. A source is sampled for each slot of each output shard. Sampling is multinomial, conditioned on
   the per-source totals, so even small sources meet their targets and none exceeds its limit.
3. A source's slots are mapped, in shard order, to a pseudorandom permutation of its blocks that is
   reshuffled every epoch. No block is repeated until all have been used.
4. Slots are joined to blocks by block index.

Planning uses only word counts; text is read only by ``MixPlan.passages``. All randomness is
hash-based, so the same documents and seed produce the same mix on any cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    call_function,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    pmod,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tickshelf.llm.frames import select_texts_with_id
from tickshelf.llm.text import split_words
from tickshelf.plans.lookups import lookup_join
from tickshelf.plans.settings import SHUFFLE_PARTITIONS
from tickshelf.plans.sharing import checkpoint

_SHUFFLE_ROUNDS = 48


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the size and layout of a mix.

    Attributes:
        share: Size of the mix as a multiple of the corpus word count.
        max_passes: Maximum number of epochs over any source. Any shortfall is redistributed to
            the other sources by weight.
        block_words: Block length in words. Only a source's final block and the last block sampled
            from it can be shorter.
        shard_blocks: Number of slots per shard.
    """

    share: float = 1.0
    max_passes: int = 3
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_passes, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "The share cannot be negative, and passes and sizes start at 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix.

    Attributes:
        sizes: ``doc_id``, ``source`` and ``size`` of each input row.
        sources: Each ``source`` with its ``weight``, ``source_size`` and ``target`` in words.
        pieces: Sampled document segments. Each places ``n_words`` from a ``doc_id`` and ``source``,
            starting at ``first_word``, at ``position`` in the block for a ``shard`` and ``slot``.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's size, source size and target, and words sampled (``taken``)."""
        sampled_df = self.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        totals_df = self.sources.select("source", "source_size", "target")
        usage_df = lookup_join(self.sizes, totals_df, ["source"]).join(
            sampled_df, "doc_id", "left"
        )
        usage_df = usage_df.fillna({"taken": 0})
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def passages(self, docs: DataFrame) -> DataFrame:
        """Return the sampled segments with their words joined by single spaces as ``text``."""
        segment = struct("shard", "slot", "position", "source", "first_word", "n_words")
        segments_df = self.pieces.groupBy("doc_id").agg(
            collect_list(segment).alias("pieces")
        )

        def with_text(segment: Column) -> Column:
            start = segment.first_word.cast("int") + 1
            length = segment.n_words.cast("int")
            return segment.withField(
                "text", array_join(F.slice("words", start, length), " ")
            )

        return (
            select_texts_with_id(docs)
            .repartition("doc_id")
            .dropDuplicates(["doc_id"])
            .join(segments_df, "doc_id")
            .select("doc_id", "pieces", split_words("text").alias("words"))
            .select("doc_id", inline(transform("pieces", with_text)))
        )

    def blocks(self, docs: DataFrame, separator: str = "\n") -> DataFrame:
        """Return ``source``, ``n_words``, ``doc_ids`` and ``text`` per ``shard`` and ``slot``."""
        parts = sort_array(collect_list(struct("position", "doc_id", "text")))
        return (
            self.passages(docs)
            .groupBy("shard", "slot", "source")
            .agg(F.sum("n_words").alias("n_words"), parts.alias("parts"))
            .withColumns(
                {
                    "doc_ids": col("parts.doc_id"),
                    "text": array_join("parts.text", separator),
                }
            )
            .drop("parts")
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Build a plan that assigns document segments to each slot of the mix.

    Each source contributes its target, rounded to a whole word. A null ``source`` is treated as
    its own source. Null or blank texts have size 0. Duplicate rows count once, and rows with a null
    id are neither counted nor sampled. Long texts span as many blocks as needed. Other columns are
    ignored. Empty input produces an empty mix.

    Args:
        weights: ``source`` and ``weight`` columns. Sources without a positive weight are excluded.
    """
    size = array_size(split_words("text")).cast("long").alias("size")
    sizes = checkpoint(docs.select(col("doc_id").cast("long"), "source", size))
    effective_size = when(col("doc_id").isNotNull(), col("size")).otherwise(0)
    deduped_df = sizes.distinct().withColumn("size", effective_size)
    sources = _compute_source_targets(deduped_df, weights, config)

    slots = _assign_slots(sources, config).withColumnRenamed("source", "slot_source")
    blocks = _pack_blocks(deduped_df.filter(col("size") > 0), config)
    same_block = expr("slot_source <=> source AND slot_block = block")
    segments_df = slots.join(
        blocks, same_block & (col("position") < col("slot_words"))
    ).select(
        *("shard", "slot", "position", "doc_id", "source", "first_word"),
        least("n_words", col("slot_words") - col("position")).alias("n_words"),
    )
    return MixPlan(sizes, sources, segments_df)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order, nulls last."""
    sort_order = col("source").asc_nulls_last()
    sources = docs.select("source").distinct().repartitionByRange(sort_order)
    sources = checkpoint(sources.withColumn("range", spark_partition_id()))
    ranked_df = _with_prefix_sum(
        sources, [], col("range"), [sort_order], lit(1), "rank"
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    weight_index = (col("rank") % len(cycle)).cast("int")
    return ranked_df.select("source", get(weights, weight_index).alias("weight"))


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``count - 1``, seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no lookup table
    and works for any count.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), count) - position, count)
        should_swap = xxhash64(key, round_number, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("long"), swap_or_not)


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute target word counts by weighted water-filling, capping each source at its limit."""
    totals_df = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(col("source").alias("weighted")).agg(
        F.max("weight").alias("given")
    )
    weight = greatest(nanvl(col("given").cast("double"), lit(0.0)), lit(0.0))
    sources = checkpoint(
        totals_df.join(weights, expr("source <=> weighted"), "left").select(
            "source", weight.alias("weight"), "source_size"
        )
    )
    limit = col("source_size") * config.max_passes
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * scale >= limit)
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            zeroifnull(F.sum("source_size")),
            zeroifnull(F.sum(when(is_capped, limit))),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(col("weight") * scale, limit))
        scale = max(
            scale, (total_words * config.share - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _pack_blocks(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Pack each source's documents into blocks, returning one row per document and ``block``."""
    sort_key = xxhash64("doc_id", lit(config.seed))
    range_bits = (4 * SHUFFLE_PARTITIONS.get(sizes.sparkSession)).bit_length()
    range_id = shiftright(sort_key, 64 - range_bits)
    size = col("size")
    offsets_df = _with_prefix_sum(
        sizes, ["source"], range_id, [sort_key, "doc_id"], size, "start"
    )

    start = col("start")
    end = col("start") + size
    length = config.block_words
    block_start = col("block") * length
    segment_start = greatest(start, block_start)
    blocks = sequence(_integer_divide(start, length), _integer_divide(end - 1, length))
    return offsets_df.withColumn("block", explode(blocks)).select(
        *("source", "block", "doc_id"),
        (segment_start - block_start).alias("position"),
        (segment_start - start).alias("first_word"),
        (least(end, block_start + length) - segment_start).alias("n_words"),
    )


def _assign_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a ``source``, ``slot_block`` and ``slot_words`` to each ``shard`` and ``slot``."""
    length = config.block_words
    size = col("source_size")
    quota = col("quota")
    n_blocks = _integer_divide(size + length - 1, length)
    n_full = _integer_divide(size, length)
    n_slots = _integer_divide(quota, size) * n_blocks + _integer_divide(
        quota % size + length - 1, length
    )
    quotas = sources.select(
        "source", "source_size", F.round("target").cast("long").alias("quota")
    )
    slots = _sample_sources(
        quotas.filter(quota > 0).withColumn("n_slots", n_slots), config
    )
    slots = _with_prefix_sum(slots, ["source"], col("shard"), ["slot"], lit(1), "turn")

    # The partial block comes last in each epoch, so a truncated epoch has used only full blocks.
    epoch = _integer_divide(col("turn"), n_blocks)
    index = col("turn") % n_blocks
    key = xxhash64("source", epoch, lit(config.seed))
    block = when(index < n_full, permute_index(index, n_full, col("key"))).otherwise(
        index
    )
    remaining_words = least(size, quota - epoch * size) - index * length
    return slots.withColumn("key", key).select(
        *("shard", "slot", "source"),
        block.alias("slot_block"),
        least(remaining_words, lit(length)).alias("slot_words"),
    )


def _sample_sources(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Sample a source for each slot without replacement, so each gets exactly ``n_slots``."""
    spark = quotas.sparkSession
    total_slots = quotas.agg(F.sum("n_slots")).first()[0] or 1
    range_id = shiftright(xxhash64("source"), 54)
    n_slots = col("n_slots")
    quotas = _with_prefix_sum(quotas, [], range_id, ["source"], n_slots, "first_ticket")

    # Explode in two stages to avoid skew: no single task generates all rows for a large source.
    last_index = col("first_ticket") + n_slots - 1
    chunk_starts = sequence("first_ticket", last_index, lit(config.shard_blocks))
    chunk_indices = sequence(
        "roll", least(col("roll") + config.shard_blocks - 1, last_index)
    )
    samples_df = (
        quotas.withColumn("roll", explode(chunk_starts))
        .repartition(SHUFFLE_PARTITIONS.get(spark), "roll")
        .withColumn("ticket", explode(chunk_indices))
        .withColumn(
            "place", permute_index(col("ticket"), lit(total_slots), lit(config.seed))
        )
    )
    return checkpoint(
        samples_df.select(
            *("source", "source_size", "quota"),
            _integer_divide(col("place"), config.shard_blocks).alias("shard"),
            (col("place") % config.shard_blocks).alias("slot"),
        )
    )


def _with_prefix_sum(
    df: DataFrame,
    keys: list[str],
    range_id: Column,
    order_by: list[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per key, computed in parallel across ranges.

    Rows are ordered by ``range_id`` and then by ``order_by``. Only the range totals are shuffled
    into a single window partition per key.
    """
    df = df.withColumn("_range", struct(*keys, range_id.alias("number")))
    preceding = (Window.unboundedPreceding, -1)
    key_window = Window.partitionBy(*(col("_range")[key] for key in keys)).orderBy(
        "_range.number"
    )
    range_window = (
        Window.partitionBy("_range").orderBy(*order_by).rowsBetween(*preceding)
    )
    offsets_df = (
        df.groupBy("_range")
        .agg(F.sum(value).alias("_total"))
        .select(
            "_range",
            F.sum("_total").over(key_window.rowsBetween(*preceding)).alias("_before"),
        )
    )
    total = zeroifnull("_before") + zeroifnull(F.sum(value).over(range_window))
    return (
        df.join(offsets_df, "_range")
        .withColumn(output_col, total)
        .drop("_range", "_before")
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
