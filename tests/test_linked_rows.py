"""Tests comparing insert conflict and identity resolution with row-by-row references. Contact data is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from changelake.functions.times import SECOND
from changelake.operators.components import find_component_roots, resolve_identities
from changelake.operators.conflicts import resolve_insert_conflicts
from changelake.plans import intake
from changelake.schemas import CUSTOMER_REQUESTS, CUSTOMERS
from changelake.sources.exports import ExportReader
from tests.builders import NOON, make_df
from tests.compare import rows


def reference_outcomes(customers_df, requests_df):
    existing_rows = rows(customers_df, "customer_id", "email")
    ids = {row[0] for row in existing_rows}
    emails = {row[1] for row in existing_rows}
    outcomes = {}
    for _, request_id, customer_id, email in rows(
        requests_df, "received_at", "request_id", "customer_id", "email"
    ):
        if customer_id is None or email is None:
            outcome = "invalid"
        elif customer_id in ids:
            outcome = "id_taken"
        elif email in emails:
            outcome = "email_taken"
        else:
            outcome = "inserted"
            ids.add(customer_id)
            emails.add(email)
        outcomes.setdefault(request_id, (request_id, customer_id, email, outcome))
    return sorted(outcomes.values())


def reference_groups(customers_df):
    groups = []
    for customer_id, email, phone in rows(
        customers_df, "customer_id", "email", "phone"
    ):
        normalized_email, phone_digits = email.strip(" ").encode().lower(), re.sub(
            "[^0-9]", "", phone or ""
        )
        match_keys = {
            key
            for key in (
                normalized_email,
                phone_digits if len(phone_digits) >= 7 else None,
            )
            if key
        }
        merged_group = match_keys.union(
            [customer_id], *[group for group in groups if group & match_keys]
        )
        groups = [group for group in groups if not group & match_keys] + [merged_group]
    id_groups = [
        sorted(item for item in group if isinstance(item, int)) for group in groups
    ]
    return sorted(
        (member_id, group[0], len(group)) for group in id_groups for member_id in group
    )


def make_requests(spark, pairs):
    requests = [
        {
            "request_id": n,
            "received_at": NOON + n // 2 * SECOND,
            "customer_id": customer_id,
            "email": f"{name}@x.test",
        }
        for n, (customer_id, name) in enumerate(pairs)
    ]
    return make_df(spark, CUSTOMER_REQUESTS, requests)


@pytest.mark.parametrize("data", ["sf0.1", "odd"])
def test_bulk_insert_matches_sequential_inserts(spark, data_dirs, data):
    exports = ExportReader(spark, data_dirs[data])
    expected = reference_outcomes(
        exports.table("shop_customers"), exports.table("customer_intake")
    )
    assert rows(intake.insert_customers_two_keys(spark, data_dirs[data])) == expected


def test_resolves_conflict_chains_exceeding_per_task_limit(spark):
    rng = random.Random(3)
    chains = [
        (2**60 + start + n // 2, start + (n + 1) // 2)
        for n in range(90)
        for start in (1000, 2000)
    ]
    random_pairs = [(rng.randrange(25), rng.randrange(25)) for _ in range(80)]
    customers_df = make_df(spark, CUSTOMERS, [])
    requests_df = make_requests(spark, chains + random_pairs)
    assert rows(
        resolve_insert_conflicts(customers_df, requests_df, requests_per_walk=40)
    ) == reference_outcomes(customers_df, requests_df)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_identity_groups_match_sequential_merge(spark, data_dirs, data):
    expected = reference_groups(
        ExportReader(spark, data_dirs[data]).table("shop_customers")
    )
    assert rows(intake.customer_identity_groups(spark, data_dirs[data])) == expected


def test_long_chain_and_shared_phone_clique_each_form_one_group(spark):
    ids = random.Random(5).sample(range(400), 400)
    chain = [
        {
            "customer_id": ids[n],
            "email": f"{n // 2}@x.test",
            "phone": f"{(n + 1) // 2:07}",
        }
        for n in range(400)
    ]
    clique = [
        {"customer_id": n, "email": f"{n}@y.test", "phone": "555-0100"}
        for n in range(1000, 1300)
    ]
    groups = rows(
        resolve_identities(make_df(spark, CUSTOMERS, chain + clique)),
        "group_id",
        "group_size",
    )
    assert Counter(groups) == {(0, 400): 400, (1000, 300): 300}


def test_plan_size_estimate_stays_bounded_for_long_chain(spark):
    roots_df = find_component_roots(spark.range(100).selectExpr("id", "id + 1 AS next"))
    assert rows(roots_df) == [(node, 0) for node in range(1, 101)]
    assert roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**64
