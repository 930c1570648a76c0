"""Connected components and customer identity resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.values import canonical_email, canonical_phone
from changelake.operators.keyed import skew_aware_join
from changelake.operators.reports import explode_entries
from changelake.session import materialize, without_size_estimate


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two bigint columns. Uses the alternating large-star and small-star algorithm
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): the edge count never
    increases, and each iteration roughly halves the length of a path.
    """
    src, dst = edges.columns
    oriented_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    current_edges = materialize(
        oriented_edges.where(F.col("node") != F.col("root")).distinct()
    )
    while True:
        endpoints = [
            {"end": F.col("node"), "other": F.col("root")},
            {"end": F.col("root"), "other": F.col("node")},
        ]
        non_roots = materialize(
            current_edges.select(explode_entries(endpoints))
            .groupBy("end")
            .agg(F.min("other").alias("lowest"), F.count("*").alias("degree"))
            .where(F.col("lowest") < F.col("end"))
        )
        if non_roots.where(F.col("degree") > 1).isEmpty():
            return current_edges
        current_edges = without_size_estimate(
            materialize(_small_star(materialize(_large_star(current_edges, non_roots))))
        )


def _large_star(edges: DataFrame, non_roots: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    joined = skew_aware_join(
        edges, non_roots.select(F.col("end").alias("root"), "lowest"), ["root"], "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        skew_aware_join(edges, min_neighbours, ["node"])
        .select(node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def with_component_id(
    df: DataFrame, id_column: str, match_columns: Sequence[str]
) -> DataFrame:
    """Add ``group_id``: the smallest id reachable through equal, non-null values in any of ``match_columns``.

    Each shared value is represented by its anchor, the smallest id that has it. Only rows with at least two
    shared values produce edges, so the graph stays small even if most rows share one value.
    """
    anchor_columns = [f"_{name}_anchor" for name in match_columns]
    with_anchors = df
    for name, anchor in zip(match_columns, anchor_columns):
        value_stats = (
            df.dropna(subset=[name])
            .groupBy(name)
            .agg(F.min(id_column).alias(anchor), F.count("*").alias("_rows"))
        )
        with_anchors = skew_aware_join(
            with_anchors,
            materialize(value_stats.where("_rows > 1").drop("_rows")),
            [name],
            "left",
        )
    with_anchors = materialize(
        with_anchors.withColumn("node", F.least(id_column, *anchor_columns))
    )
    first_anchor = F.coalesce(*anchor_columns)
    roots = find_component_roots(
        with_anchors.select(
            first_anchor.alias("one"),
            F.explode(F.array(*anchor_columns)).alias("other"),
        )
    )
    with_roots = skew_aware_join(with_anchors, roots, ["node"], "left")
    return with_roots.select(*df.columns, F.coalesce("root", "node").alias("group_id"))


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group accounts connected by shared emails or phone numbers, returning each account's group id and size."""
    contacts = customers.select(
        "customer_id",
        canonical_email(F.col("email")).alias("email"),
        canonical_phone(F.col("phone")).alias("phone"),
    )
    members = with_component_id(contacts, "customer_id", ["email", "phone"]).select(
        "customer_id", "group_id"
    )
    non_root_counts = (
        members.where(F.col("customer_id") != F.col("group_id"))
        .groupBy("group_id")
        .count()
    )
    return skew_aware_join(
        members, materialize(non_root_counts), ["group_id"], "left"
    ).select("customer_id", "group_id", (F.zeroifnull("count") + 1).alias("group_size"))
