"""Score documents by the cross-entropy difference of two n-gram models (Moore and Lewis, 2010).

The models grow with the corpus, so they are never collected or broadcast. Documents are partitioned into *blocks*
and n-grams into *shards*. Each block sends its distinct n-grams and their partial counts to the matching shards.
Each shard aggregates the counts and returns the totals to every block, in request order. A frequent n-gram
therefore costs one entry per block, and the text is shuffled only once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from changelake.functions.values import is_true
from changelake.llm import varints
from changelake.llm.columns import quoted
from changelake.llm.texts import (
    NON_SPACE,
    iter_text_chunks,
    sizes_to_offsets,
    utf8_bytes,
)
from changelake.session import shuffle_partitions
from changelake.shipping import ship_package

# Width of an n-gram's hash key. With a trillion n-grams, one in 36,000 collides and shares its counts.
_KEY_BITS = 56
_ROW_BYTES = 16
_START = np.uint64(xxh64_intdigest(b" start"))
_END = np.uint64(xxh64_intdigest(b" end"))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_REQUEST_SCHEMA = (
    "shard bigint, block bigint, ngrams bigint, keys binary, counts binary"
)
_CORPUS_STATS_SCHEMA = "words bigint, tokens bigint, target_tokens bigint"
_RESPONSE_SCHEMA = "shard bigint, block bigint, counts binary"
_SCORES_SCHEMA = (
    "n_words bigint, target_entropy double, background_entropy double, score double"
)


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    *,
    weights: Sequence[float] = (0.95, 0.3),
    text: str = "text",
    block_bytes: int = 6 * 1024 * 1024,
) -> DataFrame:
    """Return ``doc_id``, ``in_target``, ``n_words``, both cross-entropies and their difference for each document.

    The target model is trained on the documents where ``is_target`` is true, and the background model on all of
    them. Both use the same vocabulary (every word in the corpus), order and interpolation: an n-gram's relative
    frequency has weight ``weights[n - 1]``, and the remainder goes to the next lower order, down to a uniform
    distribution. Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended.

    ``score`` is ``target_entropy`` minus ``background_entropy``, in bits per token; lower means closer to the
    target. Scoring is leave-one-out: a document's own n-grams are excluded from both models, so being in the target
    gives no advantage. Its duplicates are not excluded, so deduplicate first or a model will memorize the text.

    Each task processes one block of about ``block_bytes`` of text at a time, using roughly 25 times that in memory.

    Null or empty text yields only the end token. A null ``is_target`` is treated as false, and a model with no
    documents is uniform. Duplicate rows are each counted and scored. Other columns of ``docs`` are dropped.
    """
    if not weights or not all(0 <= weight < 1 for weight in weights):
        raise ValueError("each order needs a weight from 0 to below 1")
    ship_package(docs.sparkSession)
    input_df = docs.select(
        "doc_id",
        is_true(is_target).alias("in_target"),
        utf8_bytes(quoted(text)).alias("text"),
    )
    total_bytes = (
        docs.agg(
            F.sum(F.zeroifnull(F.octet_length(quoted(text))) + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    num_blocks = max(
        shuffle_partitions(docs.sparkSession), math.ceil(total_bytes / block_bytes)
    )
    # Salt with the input partition ID: it spreads even fully identical rows and is stable across task retries.
    blocked_df = input_df.withColumn(
        "block",
        F.pmod(F.xxhash64("doc_id", "text", F.spark_partition_id()), num_blocks),
    )
    docs_by_block = blocked_df.groupBy("block")
    requests_by_shard = docs_by_block.applyInArrow(
        lambda block: _build_count_requests(block, len(weights), num_blocks),
        _REQUEST_SCHEMA,
    ).groupBy("shard")
    stats_df = requests_by_shard.applyInArrow(
        _compute_corpus_stats, _CORPUS_STATS_SCHEMA
    ).agg(F.array(*map(F.sum, ["words", "tokens", "target_tokens"])))
    responses_by_block = (
        requests_by_shard.applyInArrow(_build_count_responses, _RESPONSE_SCHEMA)
        .withColumn("sizes", stats_df.scalar())
        .groupBy("block")
    )
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, in_target boolean, {_SCORES_SCHEMA}"
    return docs_by_block.cogroup(responses_by_block).applyInArrow(
        lambda block, responses: _score_block(block, responses, weights), schema
    )


class _Tokens:
    """Hashed words for a batch of documents, with an end token after each document."""

    def __init__(self, docs: pa.Table) -> None:
        hashes, sizes = [], []
        for _, texts in iter_text_chunks(docs["text"].combine_chunks()):
            words = texts.lower().runs(NON_SPACE)
            hashes.append(np.insert(words.hashed(), words.bounds[1:], _END))
            sizes.append(words.per_text + 1)
        self.hashes = np.concatenate(hashes)
        self.sizes = np.concatenate(sizes)
        self.bounds = sizes_to_offsets(self.sizes)
        self.owners = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        self.in_target = np.repeat(
            docs["in_target"].to_numpy(zero_copy_only=False), self.sizes
        )

    def previous(self, values: np.ndarray, fill_value: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def keys(self, order: int) -> np.ndarray:
        """Return the key of the n-gram ending at each token, for each n up to ``order``. Only unigram keys are odd."""
        ngram_hashes = [self.hashes]
        while len(ngram_hashes) < order:
            context = (
                self.previous(ngram_hashes[-1], _START + len(ngram_hashes))
                * _HASH_MULTIPLIER
            )
            ngram_hashes.append(
                ((context ^ context >> 32) + self.hashes) * _HASH_MULTIPLIER
            )
        keys = np.stack(ngram_hashes) >> 65 - _KEY_BITS << 1
        keys[0] |= 1
        return keys

    def counts(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys, with their counts over all documents and over target documents."""
        flagged_keys = np.sort(self.keys(order) << 1 | self.in_target, axis=None)
        starts = _run_starts(flagged_keys >> 1)
        counts = [
            np.diff(starts, append=len(flagged_keys)),
            np.add.reduceat(flagged_keys & 1, starts).view(np.int64),
        ]
        return flagged_keys[starts] >> 1, np.column_stack(counts)


def _build_count_requests(docs: pa.Table, order: int, num_shards: int) -> pa.Table:
    """Build one request per shard, holding the block's delta-encoded keys for that shard and their counts."""
    keys, counts = _Tokens(docs).counts(order)
    shard_ids = (keys // (2**_KEY_BITS // num_shards + 1)).astype(np.int64)
    starts = _run_starts(shard_ids)
    deltas = np.diff(keys, prepend=keys[:1])
    deltas[starts] = keys[starts]
    offsets = np.append(starts, len(keys))
    payload = {
        "ngrams": np.diff(offsets),
        "keys": _encode_varints(deltas, offsets),
        "counts": _encode_varints(counts, 2 * offsets),
    }
    return pa.table(
        {
            "shard": shard_ids[starts],
            "block": pa.repeat(docs["block"][0], len(starts)),
            **payload,
        }
    )


def _decode_count_requests(
    messages: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a shard's requests into concatenated keys and counts, plus the offsets of each request."""
    sizes = messages["ngrams"].to_numpy()
    offsets = sizes_to_offsets(sizes)
    deltas = _decode_varints(messages["keys"])
    keys = np.cumsum(deltas)
    keys -= np.repeat((keys - deltas)[offsets[:-1]], sizes)
    return keys, _decode_varints(messages["counts"]).reshape(-1, 2), offsets


def _compute_corpus_stats(messages: pa.Table) -> pa.Table:
    """Compute a shard's contribution to the vocabulary size and to each model's token count."""
    keys, counts, _ = _decode_count_requests(messages)
    is_unigram = keys & 1 == 1
    num_tokens, num_target_tokens = counts[is_unigram].sum(axis=0).tolist()
    vocab = np.unique_counts(keys[is_unigram]).values
    return pa.table(
        {
            "words": [len(vocab)],
            "tokens": [num_tokens],
            "target_tokens": [num_target_tokens],
        }
    )


def _build_count_responses(messages: pa.Table) -> pa.Table:
    """Build one response per request, replacing its partial counts with the shard's totals for the same keys."""
    keys, counts, offsets = _decode_count_requests(messages)
    sort_indices = np.argsort(keys, kind="stable")
    starts = _run_starts(keys[sort_indices])
    for model_counts in counts.T:
        model_counts[sort_indices] = np.repeat(
            np.add.reduceat(model_counts[sort_indices], starts),
            np.diff(starts, append=len(keys)),
        )
    return pa.table(
        {
            "shard": messages["shard"],
            "block": messages["block"],
            "counts": _encode_varints(counts, 2 * offsets),
        }
    )


def _score_block(
    docs: pa.Table, responses: pa.Table, weights: Sequence[float]
) -> pa.Table:
    """Score a block's documents using the corpus-wide counts of its n-grams."""
    tokens = _Tokens(docs)
    key_indices, doc_counts = _key_indices_and_doc_counts(
        tokens.keys(len(weights)), tokens.owners
    )
    totals = (
        _decode_varints(responses.sort_by("shard")["counts"])
        .view(np.int64)
        .reshape(-1, 2)
    )
    if len(totals) != key_indices.max() + 1:
        raise RuntimeError(
            "the documents changed between counting and scoring; store them first"
        )
    vocab_size, *token_totals = responses["sizes"][0].as_py()
    doc_lengths = np.repeat(tokens.sizes, tokens.sizes)
    entropies = []
    for model_index, in_model in enumerate([True, tokens.in_target]):
        counts = totals[key_indices, model_index] - doc_counts * in_model
        context_counts = token_totals[model_index] - doc_lengths * in_model
        entropies.append(
            _compute_cross_entropies(
                tokens, counts, context_counts, vocab_size, weights
            )
        )
    background, target = entropies
    scores = {
        "target_entropy": target,
        "background_entropy": background,
        "score": target - background,
    }
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "in_target": docs["in_target"],
            "n_words": tokens.sizes - 1,
            **scores,
        }
    )


def _compute_cross_entropies(
    tokens: _Tokens,
    counts: np.ndarray,
    context_counts: np.ndarray,
    vocab_size: int,
    weights: Sequence[float],
) -> np.ndarray:
    """Compute each document's mean token loss under one model. The end-token count doubles as the start count."""
    probability = np.full(len(context_counts), 1 / vocab_size)
    for weight, ngram_counts in zip(weights, counts):
        probability += (
            weight
            * (context_counts > 0)
            * (ngram_counts / np.maximum(context_counts, 1) - probability)
        )
        context_counts = tokens.previous(ngram_counts, counts[0][tokens.bounds[1:] - 1])
    return np.add.reduceat(-np.log2(probability), tokens.bounds[:-1]) / tokens.sizes


def _key_indices_and_doc_counts(
    keys: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's index among the sorted distinct keys and its count within its own document."""
    sort_indices = np.argsort(keys, axis=None, kind="stable")
    is_run_start = np.zeros(keys.size, np.bool_)
    is_run_start[_run_starts(keys.ravel()[sort_indices])] = True
    key_indices = np.empty(keys.size, np.int32)
    doc_counts = np.empty(keys.size, np.int32)
    key_indices[sort_indices] = np.cumsum(is_run_start, dtype=np.int32) - 1
    is_run_start[_run_starts(np.tile(doc_indices, len(keys))[sort_indices])] = True
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=keys.size).astype(
        np.int32
    )
    doc_counts[sort_indices] = np.repeat(run_lengths, run_lengths)
    return key_indices.reshape(keys.shape), doc_counts.reshape(keys.shape)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode ``values`` into one binary value per slice between consecutive ``offsets``."""
    data, byte_offsets = varints.encode(values.ravel())
    buffers = [
        None,
        pa.py_buffer(byte_offsets[offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _decode_varints(values: pa.ChunkedArray) -> np.ndarray:
    return varints.decode(np.frombuffer(b"".join(values.to_numpy()), np.uint8))
