"""Test every operator and stage with empty tables, null values, duplicate rows and conflicting column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from changelake.llm import (
    decontamination,
    language,
    licenses,
    lm_scoring,
    mixing,
    quality,
    sharding,
    simhash,
)
from changelake.llm.__main__ import QUERIES
from changelake.llm.queries import URL_RULES
from changelake.llm.secret_scans import learn_formats, extract_credentials, scan_secrets
from changelake.llm.url_filters import filter_urls
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
EDGE_CASE_ROWS = [
    (None, None, None, None),
    (None, "no id at all", "en", "web"),
    *[(1, "the very same row", "en", "web")] * 2,
    (1, "another text under that id", None, None),
    (2, "very long " * 100_000, "en", "books"),
    *((10 + i, text, "de", "odd") for i, text in enumerate(EDGE_CASE_TEXTS)),
]


def _make_benchmark_items(docs):
    return table(docs.sparkSession, [(1, "no id"), (None, None)], SCHEMAS["benchmark"])


def _run_url_filter(docs):
    rules = table(
        docs.sparkSession, URL_RULES, "host string, path string, verdict string"
    )
    return filter_urls(
        docs.withColumns(
            {"url": F.concat(F.lit("x://"), "source"), "html": F.col("text")}
        ),
        rules,
    )


def _run_quality_classifier(docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    return quality.score_quality(
        docs,
        quality.train_quality_model(
            docs, with_conflicting_columns(labels, "text", "is_good")
        ),
    )


# Each operator is paired with the names of some of its output and internal columns.
OPERATORS = {
    "decontamination": (
        lambda docs: decontamination.find_contamination(
            docs, _make_benchmark_items(docs)
        ),
        "N_Words spans content",
    ),
    "mixing": (
        lambda docs: mixing.mix_sources(
            docs, mixing.assign_round_robin_weights(docs, [2, 1])
        ),
        "Size copies weight",
    ),
    "licenses": (licenses.scan_licenses, "Score mentions n_words"),
    "language": (
        lambda docs: language.identify_language(
            docs, language.train_language_model(docs)
        ),
        "Score label rate",
    ),
    "urls": (_run_url_filter, "Host rule rules trust linked"),
    "simhash": (simhash.near_duplicate_groups, "Fingerprint component_id lowest"),
    "sharding": (
        lambda docs: sharding.assign_shards(docs, 3),
        "Shard size slot number",
    ),
    "quality": (_run_quality_classifier, "Kept n_words length is_good"),
    "lm": (
        lambda docs: lm_scoring.cross_entropy_difference(docs, F.col("lang") == "en"),
        "Score block in_target",
    ),
    "secrets": (
        lambda docs: scan_secrets(docs, learn_formats(extract_credentials(docs), docs)),
        "Secrets found label",
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_rows_and_pass_through_other_columns(spark, name):
    operator, column_names = OPERATORS[name]
    output_column, *other_columns = column_names.split()
    result = operator(
        with_conflicting_columns(
            table(spark, EDGE_CASE_ROWS), output_column, *other_columns
        )
    )
    output_rows = result.drop("text", "html").collect()
    assert sorted(row.doc_id or 0 for row in output_rows) == sorted(
        row[0] or 0 for row in EDGE_CASE_ROWS
    )
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert all(row[output_column.lower()] != "mine" for row in output_rows)
    if name not in ("simhash", "lm"):
        assert {
            (row["row"], row["key"], row["dotted.name"], row["back`tick"])
            for row in output_rows
        } == {("mine",) * 4}
    empty_result = operator(
        with_conflicting_columns(table(spark, []), output_column, *other_columns)
    )
    assert (empty_result.collect(), empty_result.dtypes) == ([], result.dtypes)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in SCHEMAS.items():
        with_conflicting_columns(
            table(spark, [], schema), "score", "size"
        ).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query", [*QUERIES.values(), corpus_pipeline.run], ids=[*QUERIES, "pipeline"]
)
def test_queries_return_no_rows_for_empty_tables(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_preserve_input_columns_and_values(spark, tmp_path, name, stage):
    conflicting_names = (
        "score",
        "lang_pred",
        "fingerprint",
        "content",
        "contaminated",
        "copies",
        "epoch",
        "target",
    )
    docs = with_conflicting_columns(table(spark, EDGE_CASE_ROWS), *conflicting_names)
    _make_benchmark_items(docs).write.parquet(str(tmp_path / "benchmark.parquet"))
    result = stage(spark, docs, str(tmp_path))
    assert result.columns == docs.columns + (
        ["size", "shard", "slot"] if name == "sharding" else []
    )
    output_rows = {row[: len(docs.columns)] for row in result.collect()}
    assert output_rows and output_rows <= set(map(tuple, docs.collect()))
    empty_result = stage(
        spark,
        with_conflicting_columns(table(spark, []), *conflicting_names),
        str(tmp_path),
    )
    assert (empty_result.collect(), empty_result.dtypes) == ([], result.dtypes)
