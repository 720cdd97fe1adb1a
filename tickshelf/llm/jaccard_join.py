"""Exact Jaccard similarity self-join of documents over their word shingles.

Two sets that meet the threshold differ in at most H shingles, where H depends on their sizes.
Shingles are hash-partitioned into segments. Probing an inverted index with a set's subset for one
segment finds the sets that are identical in that segment; also probing its deletions (the subset
with one shingle removed) finds those that differ by one. By the pigeonhole principle, H + 1 such
probes find every match, so each document allocates its probes to the shortest posting lists.

Four optimizations let this scale to a large corpus without introducing false negatives:

* Documents with identical sets form an equivalence class with a single representative.
* A document whose subset is unique in more than H segments has no match. Pruning these first keeps
  most documents out of the deletion index, which has one entry per shingle.
* Candidate pairs are never enumerated. They are verified in tiles of bounded size, where one matrix
  product gives their exact overlaps. Documents are assigned to tiles by cluster, and clusters that
  overlap in many documents are merged so that a group does not fragment as it grows.
* For connected components, each candidate is first compared with its hub, the most typical document
  in its longest posting list. Documents connected this way are not compared again, so a large group
  of near duplicates costs one comparison per member. Only members left unconnected are tiled
  against the group, at a cost of their count times the group size.

Texts are never truncated. Duplicate rows count as one document and all get the same result. Other
columns do not affect matching, and empty input gives an empty result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_max,
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tickshelf.functions.numbers import clamp
from tickshelf.llm.components import connected_components
from tickshelf.llm.frames import (
    Materializer,
    join_doc_results,
    select_texts_with_id,
    scratch_tables,
    unique_column_name,
    spread_join,
)
from tickshelf.llm.shingle_sets import PigeonholePartitioner, ShingleSets
from tickshelf.llm.words import (
    to_list_array,
    map_chunks,
    chunk_slices,
    as_int64,
    split_batches,
)
from tickshelf.plans.settings import SHUFFLE_PARTITIONS
from tickshelf.plans.sharing import checkpoint

_TILE_KEYS = ("left_block", "right_block")
# Maximum average size of a block (one side of a tile), and the smallest worthwhile document count.
_BLOCK_DOCUMENTS = 1024
_BLOCK_SHINGLES = 500_000
_MIN_BLOCK_DOCUMENTS = 100
# Minimum count and fraction of a hub's documents in a leader's posting lists to cluster the two.
_MIN_CLUSTER_LINKS = 16
_CLUSTER_LINK_FRACTION = 0.25
# Fraction of sets sampled to estimate which deletion signatures are hot keys.
_ESTIMATE_FRACTION = 0.01


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents match.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, after ASCII
    lowercasing. A shorter text forms a single shingle. A null or blank text has an empty set and
    never matches. Shingles are compared by their 64-bit hashes.

    Attributes:
        threshold: Minimum Jaccard similarity for a match (inclusive).
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Use shingles of at least one word and a threshold in (0, 1]"
            )

    @property
    def pigeonholes(self) -> PigeonholePartitioner:
        """The segment partitioner for this threshold."""
        return PigeonholePartitioner(
            Fraction(self.threshold).limit_denominator(1_000_000)
        )

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Build the shingle set of each text."""
        return ShingleSets.of_texts(pc.ascii_lower(texts), self.shingle_words)


@dataclass(frozen=True)
class SimilarPairs:
    """All similar pairs in a corpus, with identical sets collapsed into equivalence classes.

    Attributes:
        members: ``doc_id``, ``n_shingles`` and ``class_id`` (the smallest id with the same shingle
            set) for each input row.
        pairs: One row per matching pair of classes: ``doc_id`` < ``other_id``, and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets. Rows with a null id never match."""
    with scratch_tables(docs.sparkSession) as materialize:
        members = materialize(
            _assign_equivalence_classes(docs, similarity, materialize)
        )
        index = _CandidateIndex.build(docs, members, similarity, materialize)
        singletons = index.hubs.select("doc_id", col("doc_id").alias("component"))
        tiles = index.tiles(singletons, materialize).groupBy(*_TILE_KEYS)
        pairs = tiles.applyInArrow(
            _make_all_pairs_verifier(similarity.pigeonholes),
            "doc_id long, other_id long, similarity double",
        )
        return SimilarPairs(checkpoint(members.drop("n_rows")), checkpoint(pairs))


def find_similarity_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Find the connected components of the document similarity graph.

    Returns:
        ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component) for each
        input row. Rows with a null id never match and get a null ``component_id``.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        members = materialize(
            _assign_equivalence_classes(docs, similarity, materialize)
        )
        index = _CandidateIndex.build(docs, members, similarity, materialize)
        hub_components = connected_components(
            index.hub_links(similarity.pigeonholes), materialize
        )
        initial_components = index.hubs.join(hub_components, "doc_id", "left").select(
            "doc_id", coalesce("component_id", "doc_id").alias("component")
        )
        tiles = index.tiles(initial_components, materialize).groupBy(*_TILE_KEYS)
        tile_edges = tiles.applyInArrow(
            _make_spanning_forest_verifier(similarity.pigeonholes),
            "doc_id long, other_id long",
        )
        edges = tile_edges.unionByName(
            hub_components.withColumnRenamed("component_id", "other_id")
        )
        components = connected_components(edges, materialize).withColumnRenamed(
            "doc_id", "class_id"
        )
        classes = _select_representatives(members).distinct()
        joined = spread_join(members, components, ["class_id"], "left", counts=classes)
        component_id = coalesce("component_id", "class_id").alias("component_id")
        return checkpoint(joined.select("doc_id", "n_shingles", component_id))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component, plus all rows with a null id."""
    components = find_similarity_components(docs, similarity)
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    marker_col = unique_column_name(docs, "dropped")
    return join_doc_results(docs, duplicate_ids, marker_col, "left_anti")


def _assign_equivalence_classes(
    docs: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Return each row's ``n_shingles``, ``class_id`` and ``n_rows`` (class rows with an id)."""

    def fingerprint_chunk(texts: pa.Array) -> pa.Array:
        sets = similarity.sets(texts)
        return pa.StructArray.from_arrays(
            [sets.sizes, sets.digests()], ["n_shingles", "digest"]
        )

    @arrow_udf("n_shingles long, digest binary")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return map_chunks(fingerprint_chunk, texts)

    fingerprints = docs.select(
        col("doc_id").cast("long"), fingerprint_texts("text").alias("set")
    )
    fingerprints = materialize(fingerprints.select("doc_id", "set.*"))
    can_match = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    duplicate_groups = materialize(
        fingerprints.groupBy("digest")
        .agg(F.min("doc_id").alias("least_id"), count("doc_id").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    return spread_join(fingerprints, duplicate_groups, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce(when(can_match, col("least_id")), "doc_id").alias("class_id"),
        coalesce("n_rows", lit(1)).alias("n_rows"),
    )


def _select_representatives(members: DataFrame) -> DataFrame:
    return members.filter((col("doc_id") == col("class_id")) & (col("n_shingles") > 0))


def _find_candidate_classes(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the classes that share enough subsets to possibly match, with their ``oddity``.

    ``oddity`` is an outlier score. It is lowest for a class with many duplicates and no unique
    subsets, such as the original in a group of near duplicates. It only affects hub selection.
    """
    partitioner = similarity.pigeonholes

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for entries in partitioner.signatures(
                similarity.sets(batch["text"]), whole=True
            ):
                columns = [
                    batch["doc_id"].take(entries["row"]),
                    entries["band"],
                    entries["signature"],
                ]
                yield pa.record_batch(columns, ["doc_id", "band", "signature"])

    # A subset is unique to a class if its smallest doc_id and row count equal those of the class.
    unique_counts = (
        texts.mapInArrow(emit_signatures, "doc_id long, band long, signature long")
        .groupBy("band", "signature")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id", "band", "holders")
        .agg(count("*").alias("segments"))
        .groupBy("doc_id", col("holders").alias("n_rows"))
        .agg(collect_list(struct("band", "segments")).alias("alone"))
    )
    numer, denom = partitioner.threshold.as_integer_ratio()
    size = col("n_shingles")
    pruned_bands = F.filter(
        "alone",
        lambda band: band.segments * numer > least(size, band.band) * (denom - numer),
    )
    n_unique = zeroifnull(array_max("alone").segments)
    tie_breaker = pmod(xxhash64("doc_id"), lit(1 << 30)) / (1 << 40)
    return (
        _select_representatives(members)
        .join(unique_counts, ["doc_id", "n_rows"], "left")
        .filter(zeroifnull(array_size(pruned_bands)) < _band_count(size, partitioner))
        .groupBy("doc_id")
        .agg(F.min((n_unique + 1 / col("n_rows")) / size + tie_breaker).alias("oddity"))
    )


def _band_count(size: Column, partitioner: PigeonholePartitioner) -> Column:
    numer, denom = partitioner.threshold.as_integer_ratio()
    lower_bands = F.filter(
        lit(partitioner.bands()),
        lambda band: (band < size) & (size * numer <= band * denom),
    )
    return 1 + array_size(lower_bands)


@dataclass(frozen=True)
class _CandidateIndex:
    """Inverted index over the documents that have a candidate match.

    Attributes:
        sets: ``doc_id`` and ``shingles``.
        lists: The entry count (``n_rows``) of each shared ``signature``.
        postings: ``doc_id``, the posting list key (``signature``, ``whole``), and ``probes``, which
            is true if the document probes that list and false if it is indexed in it.
        hubs: Each ``doc_id`` in the postings and its ``hub``, the most typical nearby document.
        clusters: The same documents, each assigned to a ``cluster`` of similar documents.
    """

    sets: DataFrame
    lists: DataFrame
    postings: DataFrame
    hubs: DataFrame
    clusters: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        members: DataFrame,
        similarity: SimilarityConfig,
        materialize: Materializer,
    ) -> Self:
        """Index the candidate classes and allocate probes for each."""
        texts = select_texts_with_id(docs)
        sets = materialize(
            _build_shingle_sets(
                texts,
                materialize(_find_candidate_classes(texts, members, similarity)),
                similarity,
            )
        )
        subsets = materialize(
            _build_index_entries(sets, similarity.pigeonholes, whole=True)
        )
        deletions = materialize(
            _find_matching_deletions(sets, subsets, similarity.pigeonholes, materialize)
        )
        entries = subsets.unionByName(deletions)

        list_stats = materialize(_summarize_posting_lists(entries))
        shared_entries = materialize(
            spread_join(entries.drop("oddity"), list_stats, ["signature"])
        )
        probes = materialize(_allocate_probes(shared_entries))
        probed_lists = probes.select("signature", "whole").distinct()
        indexed_entries = spread_join(
            shared_entries.filter("resident").select(probes.columns),
            probed_lists.groupBy("signature").agg(collect_set("whole").alias("kinds")),
            ["signature"],
            counts=list_stats,
        ).filter(array_contains("kinds", col("whole")))
        postings = probes.withColumn("probes", lit(True)).unionByName(
            materialize(indexed_entries.drop("kinds")).withColumn("probes", lit(False))
        )
        weight = when(col("leader") == col("doc_id"), 0).otherwise(col("n_rows"))
        hubs = materialize(
            postings.groupBy("doc_id").agg(max_by("leader", weight).alias("hub"))
        )
        clusters = _assign_clusters(postings, hubs, materialize)
        return cls(
            sets.drop("oddity"),
            list_stats,
            postings.drop("leader", "n_rows"),
            hubs,
            clusters,
        )

    def hub_links(self, partitioner: PigeonholePartitioner) -> DataFrame:
        """Return the (document, hub) pairs that meet the similarity threshold."""
        pairs = self.hubs.filter(col("doc_id") != col("hub"))
        counts = pairs.groupBy("hub").agg(count("*").alias("n_rows"))
        doc_sets = join_doc_results(self.sets, pairs, "pair", "inner").select(
            "doc_id", "pair.hub", "shingles"
        )
        hub_sets = join_doc_results(
            self.sets, counts.select(col("hub").alias("doc_id")), "id", "left_semi"
        )
        joined = spread_join(
            doc_sets, hub_sets.toDF("hub", "others"), ["hub"], counts=counts
        )
        numer, denom = partitioner.threshold.as_integer_ratio()
        overlap = array_size(array_intersect("shingles", "others")).cast("long")
        total_size = (array_size("shingles") + array_size("others")).cast("long")
        matches = joined.filter(overlap * (numer + denom) >= total_size * numer)
        return matches.select("doc_id", col("hub").alias("other_id"))

    def meetings(self, components: DataFrame, materialize: Materializer) -> DataFrame:
        """Pair each document with each ``other_cluster`` holding a cross-component candidate."""
        postings = materialize(
            self.postings.join(self.clusters.join(components, "doc_id"), "doc_id")
        )
        other_keys = (
            col(name).alias(f"other_{name}") for name in ("whole", "probes", "cluster")
        )
        sole_component = when(
            F.min("component") == F.max("component"), F.min("component")
        )
        posting_groups = postings.groupBy("signature", *other_keys).agg(
            sole_component.alias("sole_component")
        )
        is_same_component = col("component").eqNullSafe(col("sole_component"))
        return (
            spread_join(postings, posting_groups, ["signature"], counts=self.lists)
            .filter(
                expr("whole = other_whole AND probes != other_probes")
                & ~is_same_component
            )
            .select("doc_id", "component", "cluster", "other_cluster")
            .distinct()
        )

    def tiles(self, components: DataFrame, materialize: Materializer) -> DataFrame:
        """Assign shingle sets to tiles so that each candidate pair is compared in exactly one.

        Clusters are split into blocks, and a tile is a pair of blocks. A document is replicated
        only to tiles that pair its block with a cluster containing one of its candidates.

        Args:
            components: Each ``doc_id`` and its known ``component``. Pairs within the same
                component may be skipped.
        """
        comparisons = materialize(self.meetings(components, materialize))
        sizes = self.sets.select("doc_id", array_size("shingles").alias("size"))
        candidates = materialize(
            comparisons.drop("other_cluster").distinct().join(sizes, "doc_id")
        )
        assignments = _assign_blocks(
            comparisons, materialize(_compute_cluster_extents(candidates))
        )
        replicated = join_doc_results(
            self.sets, materialize(assignments), "route", "inner"
        ).select(
            "doc_id",
            "shingles",
            "route.block",
            explode("route.other_blocks").alias("other"),
        )
        return replicated.select(
            least("block", "other").alias("left_block"),
            greatest("block", "other").alias("right_block"),
            "block",
            "doc_id",
            "shingles",
        )


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def shingle_chunk(texts: pa.Array) -> pa.Array:
        sets = similarity.sets(texts)
        return to_list_array(as_int64(sets.values), sets.bounds)

    @arrow_udf("array<long>")
    def shingle_texts(texts: pa.Array) -> pa.Array:
        return map_chunks(shingle_chunk, texts)

    candidate_texts = join_doc_results(texts, candidates, "suspect", "inner").select(
        "doc_id", "suspect.oddity", "text"
    )
    candidate_texts = candidate_texts.dropDuplicates(["doc_id"])
    return candidate_texts.select(
        "doc_id", "oddity", shingle_texts("text").alias("shingles")
    )


def _build_index_entries(
    sets: DataFrame, partitioner: PigeonholePartitioner, *, whole: bool
) -> DataFrame:
    schema = StructType.fromDDL(
        "doc_id long, oddity double, resident boolean, spare long, segment long, signature long"
    )
    doc_cols = schema.names[:2]
    signature_cols = schema.names[2:]

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(
                8 * batch["shingles"].value_lengths().to_numpy()
            ):
                chunk = batch[row_slice]
                chunk_sets = ShingleSets.of_lists(chunk["shingles"])
                for entries in partitioner.signatures(chunk_sets, whole=whole):
                    columns = {
                        name: chunk[name].take(entries["row"]) for name in doc_cols
                    }
                    yield pa.record_batch(
                        columns | {name: entries[name] for name in signature_cols}
                    )

    return sets.mapInArrow(emit_entries, schema).select(lit(whole).alias("whole"), "*")


def _find_matching_deletions(
    sets: DataFrame,
    subsets: DataFrame,
    partitioner: PigeonholePartitioner,
    materialize: Materializer,
) -> DataFrame:
    """Return the deletion entries that match a whole subset, since no probe can reach the rest.

    Near duplicates share most of their deletions, which skews the join. Hot keys are estimated from
    a sample and salted. The sample only affects salting; every deletion is still joined.
    """
    sampled = _build_index_entries(
        sets.sample(_ESTIMATE_FRACTION, seed=0), partitioner, whole=False
    )
    hot_keys = sampled.groupBy("signature").count().filter(col("count") > 1)
    counts = materialize(
        hot_keys.select(
            "signature", (col("count") / _ESTIMATE_FRACTION).alias("n_rows")
        )
    )
    deletions = _build_index_entries(sets, partitioner, whole=False)
    subset_signatures = subsets.select("signature")
    return spread_join(
        deletions,
        subset_signatures.distinct(),
        ["signature"],
        "left_semi",
        counts=counts,
    )


def _summarize_posting_lists(entries: DataFrame) -> DataFrame:
    """Return each shared signature's two list lengths and ``leader`` (most typical document)."""
    return (
        entries.groupBy("signature")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("resident") & col("whole")).alias("n_whole"),
            count_if(col("resident") & ~col("whole")).alias("n_shortened"),
            min_by("doc_id", "oddity").alias("leader"),
        )
        .filter(col("n_rows") > 1)
    )


def _allocate_probes(shared_entries: DataFrame) -> DataFrame:
    """Select the posting lists that each document probes, skipping its most expensive probes.

    A segment's first probe reads the list of identical subsets. Its second reads the subsets that
    are one shingle longer or shorter. Cost is the cumulative number of other documents' entries
    read within the segment, so the second probe is always skipped before the first.
    """

    def make_probe(depth: int, whole: bool, cost: Column) -> Column:
        names = ("depth", "whole", "cost")
        return struct(
            *(lit(x).alias(name) for x, name in zip((depth, whole, cost), names))
        )

    exact = make_probe(1, True, col("n_whole") - col("resident").cast("long"))
    longer = make_probe(2, False, col("n_shortened"))
    shorter = make_probe(2, True, col("n_whole"))
    probes = shared_entries.repartition("doc_id").select(
        *("doc_id", "resident", "spare", "segment", "signature", "leader", "n_rows"),
        inline(when(col("whole"), array(exact, longer)).otherwise(array(shorter))),
    )
    segment_window = Window.partitionBy("doc_id", "resident", "segment").orderBy(
        "depth"
    )
    cost_window = Window.partitionBy("doc_id", "resident").orderBy(
        desc("total"), "segment", desc("depth")
    )
    return (
        probes.withColumn("total", F.sum("cost").over(segment_window))
        .filter(col("total") > 0)
        .withColumn("place", dense_rank().over(cost_window))
        .filter((col("place") > col("spare")) & (col("cost") > 0))
        .select("doc_id", "signature", "whole", "leader", "n_rows")
    )


def _assign_clusters(
    postings: DataFrame, hubs: DataFrame, materialize: Materializer
) -> DataFrame:
    """Assign each ``doc_id`` a ``cluster``. Clusters affect only performance, never the result.

    Larger groups of similar texts have more hubs, and each posting is replicated once per cluster
    in its list. To limit this fan-out, a cluster includes every document reachable through hubs,
    matching or not, plus the leaders whose posting lists contain many of a hub's documents.
    """
    doc_leaders = postings.select("doc_id", "leader").distinct().join(hubs, "doc_id")
    frequent_pairs = (
        doc_leaders.groupBy("hub", "leader")
        .count()
        .filter(col("count") >= _MIN_CLUSTER_LINKS)
    )
    # A hub is a leader for each of its documents, so its maximum count equals its document count.
    fraction = col("count") / F.max("count").over(Window.partitionBy("hub"))
    leader_edges = frequent_pairs.withColumn("share", fraction).filter(
        col("share") >= _CLUSTER_LINK_FRACTION
    )
    edges = hubs.union(leader_edges.select("hub", "leader")).toDF("doc_id", "other_id")
    return hubs.join(connected_components(edges, materialize), "doc_id", "left").select(
        "doc_id", coalesce("component_id", "doc_id").alias("cluster")
    )


def _compute_cluster_extents(candidates: DataFrame) -> DataFrame:
    """Return each cluster's ``n_rows`` and its ``parts``, with the number of ``blocks`` per part.

    A component that fills a block is the ``owner`` of a dedicated part, which avoids comparing it
    with itself. Smaller components share the part with a null owner, which sorts first.

    Larger blocks reduce the replication of each set. The block size is lowered only when there
    would otherwise be too few tiles in total to keep all tasks busy.
    """
    n_rows = col("n_rows")
    n_tasks = SHUFFLE_PARTITIONS.get(candidates.sparkSession)
    sums = F.sum("n_rows").alias("n_rows"), F.sum("size").alias("size")
    components = (
        candidates.withColumn("n_rows", lit(1))
        .groupBy("cluster", "component")
        .agg(*sums)
    )
    totals = components.groupBy("cluster").agg(*sums)
    target_size = greatest(
        F.sum(n_rows) / n_tasks, sqrt(F.sum(n_rows**2) / (2 * n_tasks))
    )
    docs_per_block = totals.agg(
        clamp(target_size, _MIN_BLOCK_DOCUMENTS, _BLOCK_DOCUMENTS)
    ).first()[0]
    n_blocks = greatest(n_rows / docs_per_block, col("size") / _BLOCK_SHINGLES)
    owner = when(n_blocks >= 1, col("component")).alias("owner")
    part = struct("owner", ceil(n_blocks).alias("blocks"))
    return (
        components.groupBy("cluster", owner)
        .agg(*sums)
        .groupBy("cluster")
        .agg(
            F.sum(n_rows).alias("n_rows"), sort_array(collect_list(part)).alias("parts")
        )
    )


def _assign_blocks(comparisons: DataFrame, extents: DataFrame) -> DataFrame:
    """Return each document's ``block`` and the ``other_blocks`` it must be compared with."""
    counts = comparisons.groupBy("other_cluster").agg(count("*").alias("n_rows"))
    other_extents = extents.select("cluster", "parts").toDF(
        "other_cluster", "other_parts"
    )
    joined = spread_join(comparisons, extents, ["cluster"])
    joined = spread_join(joined, other_extents, ["other_cluster"], counts=counts)

    def is_own_part(part: Column) -> Column:
        return part.owner.eqNullSafe(col("component"))

    def get_block_ids(part: Column) -> Column:
        indices = sequence(lit(0).cast("long"), part.blocks - 1)
        return transform(indices, lambda i: xxhash64("other_cluster", part.owner, i))

    own_part = coalesce(get(F.filter("parts", is_own_part), 0), get("parts", 0))
    own_block = xxhash64(
        "cluster", own_part.owner, pmod(xxhash64("doc_id"), own_part.blocks)
    )
    other_parts = F.filter("other_parts", lambda part: ~is_own_part(part))
    other_blocks = flatten(transform(other_parts, get_block_ids))
    return (
        joined.select(
            "doc_id", own_block.alias("block"), other_blocks.alias("other_blocks")
        )
        .groupBy("doc_id", "block")
        .agg(flatten(collect_list("other_blocks")).alias("other_blocks"))
    )


def _make_all_pairs_verifier(
    partitioner: PigeonholePartitioner,
) -> Callable[[pa.Table], pa.Table]:
    def verify(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        block = tile["block"].to_numpy()
        sets = ShingleSets.of_lists(tile["shingles"].combine_chunks())
        is_left, is_right = (block == tile[side].to_numpy() for side in _TILE_KEYS)
        left = sets.select(is_left)
        right = sets.select(is_right)
        overlaps = left.overlaps(right)
        is_match = partitioner.links(overlaps, left.sizes, right.sizes)
        row, column = np.nonzero(
            np.triu(is_match, 1) if (is_left & is_right).any() else is_match
        )
        left_ids = ids[is_left][row]
        right_ids = ids[is_right][column]
        overlap = overlaps[row, column]
        return pa.table(
            {
                "doc_id": np.minimum(left_ids, right_ids),
                "other_id": np.maximum(left_ids, right_ids),
                "similarity": overlap
                / (left.sizes[row] + right.sizes[column] - overlap),
            }
        )

    return verify


def _make_spanning_forest_verifier(
    partitioner: PigeonholePartitioner,
) -> Callable[[pa.Table], pa.Table]:
    """Like ``_make_all_pairs_verifier``, but reduce pairs to a forest with the same components."""
    verify_all_pairs = _make_all_pairs_verifier(partitioner)

    def build_forest(tile: pa.Table) -> pa.Table:
        edges = verify_all_pairs(tile)
        ids = np.sort(tile["doc_id"].to_numpy())
        endpoints = np.searchsorted(
            ids, [edges["doc_id"].to_numpy(), edges["other_id"].to_numpy()]
        )
        root = np.arange(len(ids))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
        is_child = ids != ids[root]
        return pa.table({"doc_id": ids[is_child], "other_id": ids[root][is_child]})

    return build_forest
