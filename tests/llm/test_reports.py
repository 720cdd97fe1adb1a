"""Tests for corpus reports on the sample datasets, using SQL or Python reference results."""

import hashlib
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import tokenize
from tests.llm.test_pii import reference_plain_spans
from tickshelf.jobs import equivalent_sql, get_module_jobs
from tickshelf.llm import jobs
from tickshelf.llm.warc_format import digest

REPORTS = list(get_module_jobs(jobs).values())


def run_all_reports(spark, data_dir):
    with ThreadPoolExecutor(max_workers=5) as pool:
        return dict(
            zip(
                REPORTS,
                pool.map(lambda job: job(spark, str(data_dir)).toArrow(), REPORTS),
            )
        )


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    return run_all_reports(spark, corpus_dir)


@pytest.fixture(scope="module")
def beside_input(results, corpus_dir):
    """Return a function that pairs each report row with its input row by key."""

    def pair_with_input(job, dataset="documents", key="doc_id"):
        tables = results[job], pq.read_table(corpus_dir / f"{dataset}.parquet")
        pairs = list(
            zip(*(table.sort_by(key).to_pylist() for table in tables), strict=True)
        )
        assert all(report_row[key] == input_row[key] for report_row, input_row in pairs)
        return pairs

    return pair_with_input


@pytest.mark.parametrize("job", [job for job in REPORTS if equivalent_sql(job)])
def test_report_matches_equivalent_sql(results, corpus_dir, job):
    assert_same_table(results[job], run_sql(corpus_dir, equivalent_sql(job)))


def test_empty_datasets_produce_empty_reports(spark, results, empty_corpus_dir):
    for job, table in run_all_reports(spark, empty_corpus_dir).items():
        assert (table.num_rows, table.schema.types) == (0, results[job].schema.types)


def test_preserves_rows_with_null_or_duplicate_ids_and_conflicting_columns(
    spark, results, corpus_dir, tmp_path
):
    output_columns = {name for table in results.values() for name in table.column_names}
    for file in corpus_dir.iterdir():
        table = pq.read_table(file)[:40]
        rows, key = table.to_pylist(), table.column_names[0]
        rows += [
            *rows[:10],
            *(
                row | {key: edge_case_id}
                for row in rows[10:15]
                for edge_case_id in (None, 20)
            ),
        ]
        table = pa.Table.from_pylist(rows, table.schema)
        for name in sorted(output_columns - {*table.column_names}):
            table = table.append_column(name, [["extra"] * len(rows)])
        pq.write_table(table, tmp_path / file.name)

    for job, table in run_all_reports(spark, tmp_path).items():
        assert (table.num_rows, table.schema.types) == (60, results[job].schema.types)


def test_archives_contain_every_page(beside_input):
    pairs = beside_input(jobs.archive_report, "pages", "page_id")
    last_id_by_html = {page["html"] or "": page["page_id"] for _, page in pairs}
    for report_row, page in pairs:
        payload = (page["html"] or "").encode()
        canonical_id = last_id_by_html[page["html"] or ""]
        type_and_reference = (
            ("response", None)
            if canonical_id == page["page_id"]
            else ("revisit", canonical_id)
        )
        assert tuple(report_row.values())[1:] == (
            len(payload),
            digest(payload),
            *type_and_reference,
            None,
        )


def test_language_id_is_accurate_on_held_out_documents(beside_input):
    correct_flags = []
    for report_row, doc in beside_input(jobs.language_report):
        assert report_row["held_out"] == (zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2)
        assert (report_row["lang_pred"] != "und") == any(
            map(str.isalpha, doc["text"] or "")
        )
        assert 0 <= report_row["score"] <= 1
        if report_row["held_out"] and doc["lang"] and doc["text"]:
            correct_flags.append(report_row["lang_pred"] == doc["lang"])
    assert sum(correct_flags) / len(correct_flags) > 0.95


def test_each_source_is_sampled_to_target_size(beside_input):
    pairs = beside_input(jobs.source_mix_report)
    sampled_sizes = Counter()
    source_sizes = Counter()
    for report_row, doc in pairs:
        assert (
            report_row["taken"]
            <= 3 * report_row["size"]
            == 3 * len(tokenize(doc["text"]))
        )
        sampled_sizes[doc["source"]] += report_row["taken"]
        source_sizes[doc["source"]] += report_row["size"]
    for report_row, doc in pairs:
        assert report_row["source_size"] == source_sizes[doc["source"]]
        assert abs(report_row["target"] - sampled_sizes[doc["source"]]) <= 0.5
    assert abs(sampled_sizes.total() - source_sizes.total()) <= len(source_sizes) / 2


def test_pii_report_lists_all_plain_spans(beside_input):
    for report_row, doc in beside_input(jobs.personal_data_report):
        spans = reference_plain_spans(doc["text"] or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            report_row["base_sha256"]
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert (report_row["spans"], report_row["n_disguised"]) == (serialized_spans, 0)
        for kind in ("email", "ip", "card", "phone"):
            assert report_row[f"n_{kind}"] == serialized_spans.count(kind)


def test_url_report_applies_longest_matching_site_rule(beside_input):
    verdicts = {rule.name: rule.verdict for rule in jobs.SITE_RULES}
    for report_row, page in beside_input(jobs.url_report, "pages", "page_id"):
        host, path = re.search("://([^/?#]*)([^?#]*)|$", page["url"] or "").groups("")
        labels = host.lower().split(".")
        url_suffixes = [".".join(labels[i:]) + path for i in range(len(labels))]
        matching_rules = [
            name
            for name in verdicts
            for suffix in url_suffixes
            if suffix.startswith(name)
        ]
        rule = max(matching_rules, key=len, default=None)
        assert (report_row["host"], report_row["path"], report_row["rule"]) == (
            host.lower(),
            path,
            rule,
        )
        assert report_row["verdict"] == verdicts.get(
            rule, "block" if report_row["keyword"] else "allow"
        )


def test_documents_overlapping_benchmark_are_contaminated(beside_input, corpus_dir):
    def extract_ngrams(text, n):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    benchmark_texts = pq.read_table(corpus_dir / "benchmark.parquet")[
        "text"
    ].to_pylist()
    long_ngrams, short_ngrams = (
        set().union(*(extract_ngrams(x, n) for x in benchmark_texts)) for n in (13, 5)
    )
    pairs = beside_input(jobs.contamination_report)
    for report_row, doc in pairs:
        if report_row["contaminated"]:
            assert extract_ngrams(doc["text"], 5) & short_ngrams
        else:
            assert not extract_ngrams(doc["text"], 13) & long_ngrams
    assert any(report_row["contaminated"] for report_row, _ in pairs)
