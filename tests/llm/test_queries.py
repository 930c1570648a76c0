"""Test the built-in queries on a full corpus against SQL and row-by-row reference implementations."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter
from itertools import combinations
from statistics import mean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from changelake.llm import __main__ as command_line
from changelake.llm import queries, queries_sql
from changelake.llm.license_texts import LICENSE_NAMES
from tests.compare import assert_same_rows
from tests.llm.corpora import collect_sorted_by_id, split_on_whitespace
from tests.llm.test_licenses import brute_force_mentions
from tests.llm.test_mixing import compute_expected_targets
from tests.llm.test_quality import counted
from tests.llm.test_secret_scans import pattern_spans
from tests.llm.test_simhash import (
    is_within_hamming_radius,
    reference_connected_components,
    simhash,
)
from tests.llm.test_url_filters import apply_url_rules


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def stored(folder, table_name):
    """Read a Parquet table into a dict of rows, keyed and sorted by ID (the first column)."""
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return {
        row[arrow_table.column_names[0]]: row
        for row in arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()
    }


@pytest.fixture(scope="module")
def docs(folder):
    return stored(folder, "documents")


@pytest.fixture(scope="module")
def texts(docs):
    return [doc["text"] or "" for doc in docs.values()]


def test_benchmark_contamination(spark, folder):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{folder}/{table_name}.parquet'"
            )
        expected = pa.table(connection.sql(queries_sql.BENCHMARK_CONTAMINATION))
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, folder), expected)


def test_source_mix(spark, folder, texts):
    rows = collect_sorted_by_id(queries.source_mix(spark, folder))
    assert [row.size for row in rows] == [
        len(split_on_whitespace(text)) for text in texts
    ]
    sources = sorted(
        {row.source for row in rows}, key=lambda source: (source is None, source)
    )
    sizes = {
        source: sum(row.size for row in rows if row.source == source)
        for source in sources
    }
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    for source, target in compute_expected_targets(
        sizes, weights, sum(sizes.values()), 3
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 3 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_license_report(spark, folder, texts):
    rows = collect_sorted_by_id(queries.license_report(spark, folder))
    for text, row in zip(texts, rows, strict=True):
        mentions = brute_force_mentions(text, LICENSE_NAMES)
        starts = [mention[1] for mention in mentions]
        labels = sorted({mention[0] for mention in mentions})
        assert row[2:6] == (
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert any(row.labels != row.base_labels for row in rows)


def test_language_predictions(spark, folder, docs):
    rows = collect_sorted_by_id(queries.language_predictions(spark, folder))
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs
    ]
    eval_rows = [
        row
        for row in rows
        if row.held_out and docs[row.doc_id]["lang"] and docs[row.doc_id]["text"]
    ]
    assert mean(row.lang_pred == docs[row.doc_id]["lang"] for row in eval_rows) > 0.97


def test_url_verdicts(spark, folder):
    rows = collect_sorted_by_id(queries.url_verdicts(spark, folder), "page_id")
    expected = [
        apply_url_rules(page["url"], queries.URL_RULES)
        for page in stored(folder, "pages").values()
    ]
    assert [
        (row.host, row.path, row.rule, row.rule and row.verdict) for row in rows
    ] == expected
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}


def test_near_duplicates(spark, folder, docs, texts):
    fingerprints = dict(zip(docs, map(simhash, texts)))
    component_ids = reference_connected_components(
        docs,
        (
            pair
            for pair in combinations(docs, 2)
            if is_within_hamming_radius(*map(fingerprints.get, pair))
        ),
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in docs
    ]
    assert (
        list(map(tuple, collect_sorted_by_id(queries.near_duplicates(spark, folder))))
        == expected
    )


def test_shard_manifest(spark, folder, texts):
    rows = collect_sorted_by_id(queries.shard_manifest(spark, folder))
    row_counts = Counter()
    shard_sizes = Counter()
    for text, row in zip(texts, rows, strict=True):
        assert (row.size, row.text_crc32 or 0) == (
            len(text.encode()) + 16,
            zlib.crc32(text.encode()),
        )
        assert row.slot == row_counts[row.shard]
        row_counts[row.shard] += 1
        shard_sizes[row.shard] += row.size
    assert list(shard_sizes) == list(range(40))
    assert max(
        abs(size - shard_sizes.total() / 40) for size in shard_sizes.values()
    ) <= max(row.size for row in rows)


def test_quality_verdicts(spark, folder, texts):
    rows = collect_sorted_by_id(queries.quality_verdicts(spark, folder))
    labels = stored(folder, "labels")
    assert [row[1:6] for row in rows] == list(map(counted, texts))
    eval_rows = [
        row
        for row in rows
        if not row.base_failed and labels.get(row.doc_id, {}).get("quality") is not None
    ]
    assert mean(row.kept == labels[row.doc_id]["quality"] for row in eval_rows) > 0.97


def test_language_model_scores_rank_non_duplicate_documents_by_quality(
    spark, folder, docs, texts
):
    scores = {
        row.doc_id: row.score
        for row in queries.language_model_scores(spark, folder).collect()
    }
    assert scores.keys() == docs.keys()
    prefix_counts = Counter(text[:100] for text in texts)
    labels = {
        doc_id: label
        for doc_id, label in stored(folder, "labels").items()
        if prefix_counts[texts[doc_id][:100]] == 1
    }
    good_scores, bad_scores = (
        [scores[doc_id] for doc_id in labels if labels[doc_id]["quality"] == quality]
        for quality in (1, 0)
    )
    assert (
        mean(
            good_score < bad_score
            for good_score in good_scores
            for bad_score in bad_scores
        )
        > 0.9
    )


def test_secret_report(spark, folder, texts):
    rows = collect_sorted_by_id(queries.secret_report(spark, folder))
    for text, row in zip(texts, rows, strict=True):
        expected_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in pattern_spans(text)
        ]
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("learned")
        ] == expected_spans
    assert sum("learned" in row.spans for row in rows) < len(rows) / 100


def test_cli_writes_query_result(spark, folder, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    command_line.main(["license_report", folder, str(tmp_path / "report")])
    assert pq.read_table(tmp_path / "report").num_rows == len(docs)
