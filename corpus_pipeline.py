"""Pipeline that turns raw documents into a shuffled training mix.

Each stage takes the Spark session, the previous stage's output, and the dataset directory. All but
the last return a subset of their input rows with every column unchanged. Each stage's output is
materialized as Parquet and read back to avoid recomputation.

The first stage drops texts that are null or contain no letters, and the second drops duplicate
rows. Rows with a null id cannot be compared, so they pass through the third and fourth stages and
are excluded from the mix. A null ``lang`` only excludes a row from language model training, and a
null ``source`` is treated as a separate source. Every stage reads texts without truncation, accepts
extra columns of any name, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tickshelf.llm.decontamination import drop_contaminated
from tickshelf.llm.exact_dedup import drop_exact_duplicates
from tickshelf.llm.jaccard_join import drop_near_duplicates
from tickshelf.llm.jobs import SOURCE_WEIGHTS
from tickshelf.llm.language_id import filter_by_language_score, train_language_model
from tickshelf.llm.mixing import assign_cyclic_weights, plan_mix
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import read_dataset


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop low-confidence texts."""
    return filter_by_language_score(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the one with the highest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample blocks into shards by source weight and return each passage's position and text."""
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).passages(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared workspace."""
    workspace = Workspace.open(spark)
    docs = read_dataset(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(workspace.folder(name))
        docs = spark.read.parquet(workspace.folder(name))
    return docs
