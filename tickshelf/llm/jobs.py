"""Report jobs that each run one corpus operator over a full dataset.

Jobs read ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text) from a data directory. When an operator returns text, the report
contains its hash instead, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    sha2,
    transform,
    when,
)

from tickshelf.llm.decontamination import mark_contaminated
from tickshelf.llm.exact_dedup import find_exact_duplicates
from tickshelf.llm.jaccard_join import SimilarityConfig, find_similarity_components
from tickshelf.llm.language_id import identify_languages, train_language_model
from tickshelf.llm.line_dedup import drop_common_lines
from tickshelf.llm.mixing import assign_cyclic_weights, plan_mix
from tickshelf.llm.pii import PII_TYPES, detect_pii
from tickshelf.llm.substring_dedup import drop_repeated_passages
from tickshelf.llm.text import null_to_empty, normalize_whitespace
from tickshelf.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, create_rules_df
from tickshelf.llm.warc import read_archives, write_archives
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import read_dataset

SOURCE_WEIGHTS = (5, 2, 1)

SITE_RULES = (
    Rule.for_site(BLOCK, "net"),
    Rule.for_site(ALLOW, "example.net", "/en/"),
    Rule.for_site(BLOCK, "example.com", "/de/"),
    Rule.for_site(ALLOW, "org", "/fr/"),
)

# URL keywords that indicate gambling, adult or spam pages, or pages without content.
BLOCKED_KEYWORDS = (
    *("casino", "poker", "jackpot", "porn", "xxx", "escort"),
    *("viagra", "pills", "payday loan", "spam", "warez", "wp login", "add to cart"),
)


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped from each document for appearing in at least three documents."""
    deduped_df = drop_common_lines(read_dataset(spark, data_dir, "documents"))
    kept_sha256 = sha2(null_to_empty("text"), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def archive_report(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read back the records.

    Args:
        folder: New output directory for the archives. Defaults to one in the shared workspace.
    """
    folder = folder or Workspace.open(spark).folder("archives")
    write_archives(read_dataset(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_dataset(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(docs.filter(~is_held_out))
    predictions_df = identify_languages(docs.select("doc_id", "text"), model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document retained by exact deduplication."""
    return find_exact_duplicates(read_dataset(spark, data_dir, "documents"))


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sources by weight into a corpus of the same size and count the sampled words."""
    docs = read_dataset(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document.

    The per-type counts and ``base_sha256`` cover only unobfuscated matches. ``spans`` also
    includes the ``n_disguised`` obfuscated ones.
    """

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        return array_size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    plain_spans = F.filter("pii", lambda span: ~span.disguised)
    return detect_pii(read_dataset(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_TYPES),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
        (array_size("pii") - array_size(plain_spans)).cast("long").alias("n_disguised"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_dataset(spark, data_dir, "documents")
    return find_similarity_components(
        docs, SimilarityConfig(shingle_words=4, threshold=0.85)
    )


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by its site ``rule``, falling back to a blocked ``keyword``."""
    keyword_rules = [Rule.for_keyword(BLOCK, keyword) for keyword in BLOCKED_KEYWORDS]
    pages = read_dataset(spark, data_dir, "pages").select("page_id", "url")
    classified_df = classify_urls(
        pages, create_rules_df(spark, [*SITE_RULES, *keyword_rules])
    )
    is_site_rule = col("rule").isin([rule.name for rule in SITE_RULES])
    return classified_df.select(
        *("page_id", "host", "path"),
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("keyword"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as part of 50-word spans seen in an earlier document."""
    docs = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    kept_sha256 = sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", kept_sha256
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match for each."""
    docs, items = (
        read_dataset(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged_df = mark_contaminated(docs, items)
    return flagged_df.select(
        "doc_id", "contaminated", "n_items", "item_id", "similarity"
    )
