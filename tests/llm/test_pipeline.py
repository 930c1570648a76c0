"""End-to-end tests for the corpus pipeline on a corpus with injected bad documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import generate_text, split_on_whitespace, table
from tests.llm.test_sharding import validate_shard_assignments

CLEAN_DOC_COUNT = 150


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(23)
    languages = rng.choices(["en", "de", "ru"], k=CLEAN_DOC_COUNT)
    rows = [
        (i, generate_text(rng, 100, lang), lang, "abc"[i % 3])
        for i, lang in enumerate(languages)
    ]
    benchmark_text = generate_text(rng, 30)
    bad_texts = [
        None,
        "404 - 1234",
        rows[0][1],
        rows[1][1].replace(" ", "\n"),
        f"{generate_text(rng, 100)} {benchmark_text.upper()}",
    ]
    rows += [(CLEAN_DOC_COUNT + i, text, None, "a") for i, text in enumerate(bad_texts)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    table(spark, [(1, benchmark_text)], "item_id bigint, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_each_filter_stage_removes_only_its_target_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for (_, stage), remaining_bad_indices in zip(
        corpus_pipeline.STAGES, [(2, 3, 4), (4,), ()]
    ):
        docs = table(spark, stage(spark, docs, corpus).collect())
        assert sorted(row.doc_id for row in docs.collect()) == [
            *range(CLEAN_DOC_COUNT),
            *(CLEAN_DOC_COUNT + i for i in remaining_bad_indices),
        ]


def test_output_matches_source_weights_and_has_balanced_shards(spark, corpus, tmp_path):
    rows = validate_shard_assignments(corpus_pipeline.run(spark, corpus), 40)
    word_counts = Counter()
    for row in rows:
        word_counts[row.source] += len(split_on_whitespace(row.text))
    targets = [100 * CLEAN_DOC_COUNT * weight / 8 for weight in (5, 2, 1)]
    assert [word_counts[source] for source in "abc"] == pytest.approx(targets, abs=50)
    assert max(row.doc_id for row in rows) < CLEAN_DOC_COUNT
    assert (
        validate_shard_assignments(
            corpus_pipeline.write_corpus(spark, corpus, str(tmp_path / "out")), 40
        )
        == rows
    )
    assert len(list(tmp_path.glob("out/shard=*"))) == 40


def test_language_filter_without_labels_keeps_texts_with_letters(spark):
    docs = table(
        spark, [(1, "word", None, "a"), (2, "123", None, "a"), (3, None, None, "a")]
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ] == [1]
