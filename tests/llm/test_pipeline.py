"""End-to-end tests for the pipeline that builds a training mix from documents."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
    tokenize,
)
from tests.support import create_df
from tickshelf.sources.datasets import read_dataset

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"


def test_each_stage_filters_expected_documents(spark, tmp_path):
    rng = random.Random(8)
    first, second, third, benchmark_words = (
        generate_words(rng, count) for count in (300, 300, 30_000, 30)
    )
    texts = [
        *(
            (1, first),
            (2, first),
            (2, first),
            (3, second),
            (4, apply_random_edits(rng, second, 2)),
        ),
        *(
            (5, generate_words(rng, 50) + benchmark_words),
            (6, third),
            (7, ["1234"]),
            (None, generate_words(rng, 9)),
        ),
    ]
    rows = [
        (doc_id, " ".join(words), "xx", None if doc_id == 6 else "a")
        for doc_id, words in texts
    ]
    rows += [(8, None, None, None), (9, "", "xx", "a")]
    docs_df = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    benchmark_df = create_df(
        spark, [(1, " ".join(benchmark_words))], "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    columns, ids_per_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.columns == columns
        assert_extra_columns_preserved(docs_df.collect())
        ids_per_stage.append(sorted((row.doc_id for row in docs_df.collect()), key=str))
    assert ids_per_stage == [
        [1, 2, 2, 3, 4, 5, 6, None],
        [2, 3, 4, 5, 6, None],
        [2, 3, 5, 6, None],
        [2, 3, 6, None],
    ]
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, str(tmp_path))
    assert dict(mixed_df.groupBy("doc_id").sum("n_words").collect()) == {
        2: 900,
        3: 900,
        6: 28_800,
    }


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", 5),
        ("exact_dedup", 7),
        ("jaccard_join", 10),
        ("decontamination", 10),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, corpus_dir, name, kept):
    rows = [
        (doc_id, text, "xx" if doc_id % 2 else None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (7, "twice", "xx", "a"),
        (7, "twice", "xx", "a"),
        (None, "twice", None, "a"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    output_rows = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, str(corpus_dir)
    ).collect()
    assert len(output_rows) == kept
    assert {*output_rows} <= {*docs_df.collect()}


def test_language_filter_drops_unknown_languages(spark, corpus_dir):
    docs_df = read_dataset(spark, str(corpus_dir), "documents").filter(
        "text RLIKE '[a-zA-Z]'"
    )
    # Synthetic gibberish, plus two writing systems that are absent from the corpus.
    texts = (
        "w" * 70_000,
        "xqzj wvkp qqzx " * 20,
        "Дети играют в саду. " * 9,
        "庭で遊ぶ子供。" * 9,
    )
    unknown_lang_df = create_df(
        spark, [(-1, text, None, None) for text in texts], SCHEMA
    )
    combined_df = docs_df.unionByName(unknown_lang_df, allowMissingColumns=True)
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, combined_df, str(corpus_dir)
    )
    assert sorted(filtered_df.select("doc_id").collect()) == sorted(
        docs_df.select("doc_id").collect()
    )


def test_mix_passages_match_source_documents(spark, corpus_dir):
    docs = read_dataset(spark, str(corpus_dir), "documents").collect()
    words_by_id = {row.doc_id: tokenize(row.text) for row in docs}
    passages = corpus_pipeline.run(spark, str(corpus_dir)).collect()
    for row in passages:
        assert row.text == " ".join(
            words_by_id[row.doc_id][row.first_word :][: row.n_words]
        )
    assert (
        0.7
        < sum(row.n_words for row in passages) / sum(map(len, words_by_id.values()))
        < 1
    )


def test_empty_corpus_produces_empty_mix(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, str(empty_corpus_dir)).isEmpty()
