"""Test shard assignment against prefix sums computed over a single sorted list."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changelake.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, table


def validate_shard_assignments(sharded_df, num_shards):
    """Check sizes, shards and slots against a prefix-sum reference and return the rows sorted by shard and slot."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    total_bytes = sum(row.size for row in rows)
    byte_offset = 0
    row_counts = Counter()
    for row in rows:
        shard = (2 * byte_offset + row.size) * num_shards // (2 * total_bytes)
        assert (row.size, row.shard, row.slot) == (
            len((row.text or "").encode()) + 16,
            shard,
            row_counts[shard],
        )
        byte_offset += row.size
        row_counts[shard] += 1
    return rows


@pytest.mark.parametrize(
    ("shards", "partition_bytes"), [(1, 2**28), (7, 2**28), (40, 3000)]
)
def test_shards_are_contiguous_and_balanced(spark, shards, partition_bytes):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 60), "de") for _ in range(600)),
    ]
    ids = [*rng.sample(range(-(2**62), 2**62, 2**20), len(texts) - 300), *range(300)]
    docs = table(spark, list(zip(ids, texts)), "doc_id bigint, text string")
    rows = validate_shard_assignments(
        assign_shards(docs, shards, partition_bytes=partition_bytes), shards
    )
    assert [row.doc_id for row in rows] == sorted(ids)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(shards)
    ]
    assert all(
        abs(size - sum(shard_sizes) / shards) <= max(row.size for row in rows)
        for size in shard_sizes
    )


def test_assigns_unique_slots_to_null_ids_ties_and_duplicate_rows(spark):
    input_rows = [(None, f"text {i}") for i in range(50)] + [(1, "same")] * 50
    input_rows += [(1, None), (None, None), (2, "z")]
    rows = validate_shard_assignments(
        assign_shards(table(spark, input_rows, "doc_id bigint, text string"), 5), 5
    )
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    assert [row.doc_id for row in rows] == [None] * 51 + [1] * 51 + [2]
    assert (
        validate_shard_assignments(
            assign_shards(
                table(spark, input_rows[::-1], "doc_id bigint, text string"), 5
            ),
            5,
        )
        == rows
    )


@pytest.mark.parametrize(
    "ids", [range(2000), [None] * 1500 + [1] * 500], ids=["own_ids", "equal_rows"]
)
def test_duplicate_sort_keys_do_not_cause_partition_skew(spark, ids):
    duplicates_df = table(
        spark, [(doc_id, "copy") for doc_id in ids], "doc_id bigint, text string"
    )
    sharded_df = assign_shards(
        duplicates_df, 4, order=F.xxhash64("text"), partition_bytes=4000
    )
    assert len(validate_shard_assignments(sharded_df, 4)) == 2000
    assert (
        max(
            Counter(
                sharded_df.select(F.spark_partition_id(), "slot")
                .toArrow()[0]
                .to_pylist()
            ).values()
        )
        < 500
    )


def test_oversized_document_leaves_empty_shards(spark):
    rows = validate_shard_assignments(
        assign_shards(documents(spark, ["a", "é" * 2_000_000, "b"]), 5), 5
    )
    assert [row.shard for row in rows] == [0, 2, 4]


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    docs = documents(spark, [f"text {i}" for i in range(500)])
    written_df = write_shards(
        assign_shards(docs, 3, order=F.xxhash64("doc_id")), str(tmp_path / "shards")
    )
    rows = validate_shard_assignments(written_df, 3)
    written_texts = [
        text
        for file in sorted(tmp_path.glob("shards/*/*.parquet"))
        for text in pq.read_table(file)["text"]
    ]
    assert [text.as_py() for text in written_texts] == [row.text for row in rows]
    assert (
        sorted(row.doc_id for row in rows)
        == list(range(500))
        != [row.doc_id for row in rows]
    )
