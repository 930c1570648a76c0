"""Resolve bulk insert conflicts on two unique columns with the same result as row-by-row inserts.

A request is inserted unless an earlier *inserted* request has the same id or email, so dependency
chains can be arbitrarily long. A distributed pass accepts every request that is earliest on both keys
and rejects those that conflict with it. This resolves nearly all requests, including hot keys.
Passes repeat as long as they halve the pending requests. The remaining long chains are split into
connected components, which tasks process sequentially in batches of bounded size.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.operators.components import with_component_id
from changelake.operators.keyed import skew_aware_join, union_all
from changelake.operators.timeline import Timeline, running_sum
from changelake.schemas import REQUEST_ORDER
from changelake.session import materialize, shuffle_partitions, without_size_estimate

_UNIQUE_COLUMNS = ("customer_id", "email")
_REQUESTS_PER_TASK = 200_000


def resolve_insert_conflicts(
    customers: DataFrame,
    requests: DataFrame,
    requests_per_walk: int = _REQUESTS_PER_TASK,
) -> DataFrame:
    """Return each request's ``outcome``: 'invalid', 'id_taken', 'email_taken' or 'inserted'."""
    unique_requests = requests.select(
        "request_id", "received_at", *_UNIQUE_COLUMNS
    ).distinct()
    for name in _UNIQUE_COLUMNS:
        existing_keys = customers.select(
            name, F.lit(True).alias(f"{name}_stored")
        ).distinct()
        unique_requests = skew_aware_join(
            unique_requests, existing_keys, [name], "left", costly_rows=True
        )
    unique_requests = materialize(unique_requests)

    is_valid = F.col("customer_id").isNotNull() & F.col("email").isNotNull()
    is_new = F.col("customer_id_stored").isNull() & F.col("email_stored").isNull()
    inserted = _select_accepted_requests(
        unique_requests.where(is_valid & is_new).select(
            *REQUEST_ORDER, *_UNIQUE_COLUMNS
        ),
        requests_per_walk,
    )

    sort_key = F.struct(*REQUEST_ORDER)
    outcome = (
        F.when(~is_valid, "invalid")
        .when(F.col("customer_id_stored") | (F.col("taken_at") < sort_key), "id_taken")
        .when(F.col("taken_at") == sort_key, "inserted")
        .otherwise("email_taken")
    )
    joined = skew_aware_join(
        unique_requests,
        inserted.select("customer_id", sort_key.alias("taken_at")),
        ["customer_id"],
        "left",
    )
    return joined.select("request_id", *_UNIQUE_COLUMNS, outcome.alias("outcome"))


def _select_accepted_requests(
    candidates: DataFrame, requests_per_walk: int
) -> DataFrame:
    """Return the candidates that row-by-row insertion would accept."""
    accepted_dfs, pending = [], candidates
    previous_count = pending_count = math.inf
    while 0 < pending_count <= previous_count / 2:
        accepted_dfs.append(materialize(_select_first_on_both_keys(pending)))
        pending = _drop_conflicting_requests(pending, accepted_dfs[-1])
        previous_count = pending_count
        pending_count = pending.count()
    num_buckets = max(
        shuffle_partitions(candidates.sparkSession),
        4 * pending_count // requests_per_walk,
    )
    components = with_component_id(pending, "request_id", _UNIQUE_COLUMNS)
    pending = materialize(
        components.withColumn(
            "lane", F.pmod(F.xxhash64("group_id"), F.lit(num_buckets))
        )
    )
    while not pending.isEmpty():
        accepted_dfs.append(
            materialize(
                _resolve_sequentially(
                    _select_earliest_requests(pending, requests_per_walk)
                )
            )
        )
        pending = _drop_conflicting_requests(pending, accepted_dfs[-1])
    return union_all(accepted_dfs)


def _select_first_on_both_keys(candidates: DataFrame) -> DataFrame:
    """Return the candidates that are the earliest for both their customer id and their email."""
    earliest = F.min(F.struct(*REQUEST_ORDER, *_UNIQUE_COLUMNS)).alias("first")
    by_id, by_email = (
        candidates.groupBy(name).agg(earliest).select("first.*")
        for name in _UNIQUE_COLUMNS
    )
    return by_id.join(by_email.select("request_id"), "request_id", "left_semi")


def _drop_conflicting_requests(candidates: DataFrame, accepted: DataFrame) -> DataFrame:
    """Drop the accepted requests and any candidates that share a unique key with them."""
    for name in _UNIQUE_COLUMNS:
        candidates = skew_aware_join(
            candidates, accepted.select(name), [name], "left_anti"
        )
    return without_size_estimate(materialize(candidates))


def _select_earliest_requests(pending: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` requests per hash bucket (``lane``). Later requests cannot affect their outcome."""
    ranked = (
        Timeline.of(pending, ["lane"], REQUEST_ORDER)
        .scan(turn=running_sum(F.lit(1)))
        .rows
    )
    return materialize(ranked.where(F.col("turn") <= limit).drop("turn"))


def _resolve_sequentially(requests: DataFrame) -> DataFrame:
    """Process each bucket in arrival order and return the accepted requests. A bucket must fit in one task."""

    def resolve_bucket(bucket_pdf: pd.DataFrame) -> pd.DataFrame:
        used_customer_ids = set()
        used_emails = set()
        accepted_request_ids = []
        for request in bucket_pdf.sort_values(["micros", "request_id"]).itertuples():
            if (
                request.customer_id not in used_customer_ids
                and request.email not in used_emails
            ):
                used_customer_ids.add(request.customer_id)
                used_emails.add(request.email)
                accepted_request_ids.append(request.request_id)
        return pd.DataFrame({"request_id": accepted_request_ids})

    accepted = (
        requests.select(
            "lane",
            F.unix_micros("received_at").alias("micros"),
            "request_id",
            *_UNIQUE_COLUMNS,
        )
        .groupBy("lane")
        .applyInPandas(resolve_bucket, "request_id bigint")
    )
    return requests.drop("lane").join(accepted, "request_id", "left_semi")
