"""Test benchmark decontamination against a brute-force sliding-window search."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from changelake.llm.decontamination import find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
    find_word_matches,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text, items, window_size):
    matches = find_word_matches(text)
    words = [match[0] for match in matches]
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in find_word_matches(item_text)]
        width = min(window_size, len(item_words))
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in windows:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    starts = sorted(hit_positions - {pos + 1 for pos in hit_positions})
    ends = sorted({pos + 1 for pos in hit_positions} - hit_positions)
    spans = [
        (first, end, matches[first].start(), matches[end - 1].end())
        for first, end in zip(starts, ends)
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        spans,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def collect_results(df):
    return [
        (row.n_words, row.n_hit, row.item_ids, row.spans, row.contaminated)
        for row in collect_sorted_by_id(df)
    ]


@pytest.mark.parametrize(
    "limits",
    [{}, {"automaton_bytes": 2500}, {"automaton_bytes": 1500, "sieve_bytes": 1}],
)
def test_finds_benchmark_passages_ignoring_case_and_punctuation(spark, limits):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(rng, rng.choice([2, 12, 13, 14, 60]), "es"))
        for item_id in range(25)
    ]
    items += [
        (None, generate_text(rng, 20)),
        (3, generate_text(rng, 15)),
        (30, None),
        (31, "?!"),
        items[5],
        (32, items[6][1]),
    ]
    items += [(33, " ".join(items[8][1].split()[-7:]) + " " + generate_text(rng, 9))]
    texts = [*EDGE_CASE_TEXTS, items[8][1] + " " + " ".join(items[-1][1].split()[7:])]
    for _ in range(60):
        passages = [
            " ;\n".join((text or "").split()[rng.choice([0, 0, 2]) :])
            for _, text in rng.sample(items, 3)
        ]
        texts.append(
            " ".join(
                [
                    generate_text(rng, rng.choice([0, 5, 900])),
                    passages[0].replace("o", "O"),
                    *passages[1:],
                ]
            )
        )
    result = find_contamination(
        documents(spark, texts), table(spark, items, ITEMS_SCHEMA), **limits
    )
    assert collect_results(result) == [
        brute_force_contamination(text, items, 13) for text in texts
    ]
    assert {row.contaminated for row in result.where("n_hit > 0").collect()} == {
        True,
        False,
    }


def test_scans_corpus_twice_when_benchmark_needs_multiple_automata(spark):
    rng = random.Random(31)
    read_count = spark.sparkContext.accumulator(0)
    items = [(item_id, generate_text(rng, 20)) for item_id in range(6)]
    texts = [
        *(generate_text(rng, 50) for _ in range(20)),
        *(f"{text} {items[0][1]}" for _, text in items),
    ]

    @F.udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    docs = documents(spark, texts).withColumn(
        "text", F.explode(F.array(count_reads("text")))
    )
    result = find_contamination(
        docs, table(spark, items, ITEMS_SCHEMA), automaton_bytes=1, sieve_bytes=4096
    )
    assert collect_results(result) == [
        brute_force_contamination(text, items, 13) for text in texts
    ]
    assert read_count.value == 2 * len(texts)


def test_handles_dense_overlaps_and_shared_suffixes(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [(0, " ".join(vocabulary)), (1, "w0"), (2, "w1 w0"), (3, "w0 w1 w0 w1 w2")]
    texts = [
        " ".join(rng.choices(vocabulary[: rng.choice([3, 400])], k=50))
        for _ in range(40)
    ]
    result = find_contamination(
        documents(spark, texts), table(spark, items, ITEMS_SCHEMA), window=3
    )
    assert collect_results(result) == [
        brute_force_contamination(text, items, 3) for text in texts
    ]


def test_windows_do_not_match_across_document_boundaries(spark):
    docs = documents(spark, ["one two", "three four"]).coalesce(1)
    assert [
        row.n_hit
        for row in find_contamination(
            docs, table(spark, [(1, "two three")], ITEMS_SCHEMA)
        ).collect()
    ] == [0, 0]


def test_five_percent_contamination_threshold_is_inclusive(spark):
    docs = documents(spark, ["leak" + " pad" * 19, "leak" + " pad" * 20])
    result = find_contamination(docs, table(spark, [(1, "leak")], ITEMS_SCHEMA))
    assert [row.contaminated for row in collect_sorted_by_id(result)] == [True, False]


def test_searches_for_questions_and_answers_to_end_of_long_text(spark):
    items = table(
        spark,
        [("q1", "Who wrote it?", "Nobody did")],
        "item_id string, question string, answer string",
    )
    text = "filler é " * 400_000 + "NOBODY, did"
    (row,) = find_contamination(
        documents(spark, [text]), items, item_texts=["question", "answer"]
    ).collect()
    assert (row.n_words, row.item_ids) == (800_002, ["q1"])
    assert [text[span.start : span.end] for span in row.spans] == ["NOBODY, did"]


def test_empty_benchmark_produces_no_matches(spark):
    assert collect_results(
        find_contamination(documents(spark, ["a b"]), table(spark, [], ITEMS_SCHEMA))
    ) == [(2, 0, [], [], False)]
