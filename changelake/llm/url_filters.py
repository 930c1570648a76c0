"""Filter URLs using allow/block rules and trust propagation over the link graph, with DataFrame operations only."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.values import is_true
from changelake.llm.columns import pack_columns, unpack_columns
from changelake.operators.keyed import skew_aware_join, union_all
from changelake.operators.reports import explode_entries
from changelake.session import materialize, shuffle_partitions

ALLOW, BLOCK = "allow", "block"
TRUST, DISTRUST = "trust", "distrust"
# Hostname keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
SUSPICIOUS_KEYWORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_NODE_KEY = ["walk", "node"]
_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    suspicious_keywords: Sequence[str] = SUSPICIOUS_KEYWORDS,
    threshold: float = 0.05,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` columns to ``pages`` (url, html).

    A rule (host, path, verdict) matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest matching rule applies, and block rules take precedence in a tie.

    Unmatched pages are classified using the link graph. Blocked seeds are hosts whose root path is blocked by a rule or
    whose name contains one of ``suspicious_keywords``; trusted seeds are the remaining hosts with an allow rule. A page
    is blocked if its host's distrust exceeds its trust (see ``compute_host_scores``) by more than ``threshold``.

    HTML is read once to extract links and is never shuffled. Everything else is computed per distinct host.

    A URL that is null or lacks '://' has an empty host and path, matches no rule and is allowed. Null HTML has no
    links, and duplicate links count once. Rules with no host or verdict are ignored; a rule with no path matches
    every path.
    """
    edges = materialize(extract_host_edges(pages))
    all_hosts = pages.select(url_host(F.col("url")).alias("host")).union(
        edges.select("linked")
    )
    hosts = materialize(all_hosts.where(F.col("host") != "").distinct())
    host_rules = materialize(_match_host_rules(hosts, rules))
    scores = compute_host_scores(
        edges,
        _select_seed_hosts(hosts, host_rules, suspicious_keywords),
        damping=damping,
        tolerance=tolerance,
    )
    host_lookup = materialize(host_rules.join(scores, "host", "full"))
    packed = pack_columns(
        pages, host=url_host(F.col("url")), path=url_path(F.col("url"))
    )
    rule = F.col("deciding")
    graph_verdict = F.when(F.col(DISTRUST) - F.col(TRUST) > threshold, BLOCK).otherwise(
        ALLOW
    )
    classified = (
        skew_aware_join(packed, host_lookup, ["host"], "left")
        .fillna(0.0, [TRUST, DISTRUST])
        .withColumn("deciding", _first_matching_rule(F.col("rules"), F.col("path")))
        .withColumns(
            {
                "rule": rule["text"],
                "verdict": F.coalesce(rule["verdict"], graph_verdict),
            }
        )
    )
    return unpack_columns(
        classified, "host", "path", "rule", "verdict", TRUST, DISTRUST
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first '://', up to '/', '?' or '#'."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host, up to '?' or '#'."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def extract_host_edges(pages: DataFrame) -> DataFrame:
    """Return the distinct edges from each page's ``host`` to its ``linked`` hosts, excluding self-loops."""
    linked_host = F.explode(
        F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN)))
    )
    return (
        pages.select(url_host(F.col("url")).alias("host"), linked_host.alias("linked"))
        .withColumn("linked", _ascii_lower(F.col("linked")))
        .where((F.col("host") != "") & (F.col("host") != F.col("linked")))
        .distinct()
    )


def compute_host_scores(
    edges: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 0.001,
    links_per_row: int = 10_000,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for hosts reached from ``seeds`` (host, walk) over ``extract_host_edges`` output.

    Trust is personalised PageRank from the trusted seeds. Distrust is the same from the blocked seeds on the
    reversed graph, so a host is penalised for its outbound links, not its inbound ones. Both are normalised to
    one unit per seed, which makes thresholds comparable across graphs.

    Hosts are encoded as 64-bit hashes, and adjacency lists are split into chunks of about ``links_per_row`` to spread
    high-degree nodes over many tasks. The lists are partitioned once. Both random walks run together, and each
    iteration propagates only the residual mass. Iteration stops once all remaining steps could change no host's
    score by more than ``tolerance``, regardless of the number of seeds.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError("damping lies between 0 and 1, and tolerance above 0")
    valid_seeds = materialize(seeds.select("walk", "host").dropna().distinct())
    steps = [
        valid_seeds.select(
            "walk", F.xxhash64("host").alias("node"), F.lit(1.0).alias("mass")
        )
    ]
    seed_mass = residual_mass = total_mass = _mass_per_walk(steps[0])
    # A residual of this size, in score units, adds at most the tolerance over all remaining iterations.
    max_residual = tolerance * (1 - damping) / damping
    with _cached_adjacency_lists(edges, links_per_row) as (out_degrees, adjacency):
        while any(
            mass * seed_mass[walk] / total_mass[walk] > max_residual
            for walk, mass in residual_mass.items()
        ):
            steps.append(
                materialize(_propagate_mass(steps[-1], out_degrees, adjacency, damping))
            )
            residual_mass = _mass_per_walk(steps[-1])
            total_mass = {
                walk: total + residual_mass.get(walk, 0.0)
                for walk, total in total_mass.items()
            }
    # A walk restarts at a seed when it reaches a dangling node, which is equivalent to scaling up all of its mass.
    scales = {
        walk: seed_mass.get(walk, 0.0) / total_mass.get(walk, 1.0)
        for walk in (TRUST, DISTRUST)
    }
    score_exprs = [
        F.sum(
            F.when(F.col("walk") == walk, F.col("mass") * scale).otherwise(0.0)
        ).alias(walk)
        for walk, scale in scales.items()
    ]
    hosts = (
        edges.select(F.explode(F.array("host", "linked")).alias("host"))
        .union(valid_seeds.select("host"))
        .distinct()
    )
    node_scores = union_all(steps).groupBy("node").agg(*score_exprs)
    return (
        hosts.withColumn("node", F.xxhash64("host"))
        .join(node_scores, "node")
        .drop("node")
    )


@contextmanager
def _cached_adjacency_lists(
    edges: DataFrame, links_per_row: int
) -> Iterator[list[DataFrame]]:
    """Yield out-degrees (``links``, ``parts``) and chunked adjacency lists (``part``, ``next``) per walk and node.

    Both are partitioned by their join keys and cached. Partitions lost with an executor are reloaded from shared storage.
    """
    src = F.xxhash64("host")
    dst = F.xxhash64("linked")
    forward = {"walk": F.lit(TRUST), "node": src, "next": dst}
    reverse = {"walk": F.lit(DISTRUST), "node": dst, "next": src}
    transitions = edges.select(explode_entries([forward, reverse]))
    counts = transitions.groupBy(*_NODE_KEY).agg(F.count("*").alias("links"))
    out_degrees = materialize(
        counts.withColumn("parts", F.ceil(F.col("links") / links_per_row))
    )
    adjacency = materialize(
        skew_aware_join(
            transitions, out_degrees.where(F.col("parts") > 1), _NODE_KEY, "left"
        )
        .groupBy(*_NODE_KEY, F.zeroifnull(F.pmod("next", "parts")).alias("part"))
        .agg(F.collect_list("next").alias("next"))
    )
    cached = [
        df.repartition(shuffle_partitions(edges.sparkSession), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
        for df, join_keys in [
            (out_degrees, _NODE_KEY),
            (adjacency, [*_NODE_KEY, "part"]),
        ]
    ]
    try:
        yield cached
    finally:
        for df in cached:
            df.unpersist()


def _propagate_mass(
    node_mass: DataFrame, out_degrees: DataFrame, adjacency: DataFrame, damping: float
) -> DataFrame:
    """Run one PageRank step: distribute the damped mass over outgoing edges and sum it per destination node."""
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    mass_per_edge = damping * F.col("mass") / F.col("links")
    outgoing = out_degrees.join(node_mass, _NODE_KEY).select(
        *_NODE_KEY, part.alias("part"), mass_per_edge.alias("mass")
    )
    incoming = adjacency.join(outgoing, [*_NODE_KEY, "part"]).select(
        "walk", F.explode("next").alias("node"), "mass"
    )
    return incoming.groupBy(*_NODE_KEY).agg(F.sum("mass").alias("mass"))


def _mass_per_walk(node_mass: DataFrame) -> dict[str, float]:
    return dict(node_mass.groupBy("walk").agg(F.sum("mass")).collect())


def _match_host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect each host's matching ``rules``, highest precedence first. Unmatched hosts are omitted."""
    domain = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule_text = F.concat(domain, path)
    rule = F.struct(
        F.length(rule_text).alias("length"),
        "verdict",
        rule_text.alias("text"),
        path.alias("path"),
    )
    rules_by_domain = materialize(
        rules.where(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
        .groupBy(domain.alias("domain"))
        .agg(F.collect_set(rule).alias("rules"))
    )
    max_depth = (
        rules_by_domain.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    domains = F.array_distinct(
        F.array(
            *[
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            ]
        )
    )
    return (
        skew_aware_join(
            hosts.withColumn("domain", F.explode(domains)), rules_by_domain, ["domain"]
        )
        .groupBy("host")
        .agg(F.sort_array(F.flatten(F.collect_list("rules")), asc=False).alias("rules"))
    )


def _first_matching_rule(rules: Column, path: Column) -> Column:
    return F.get(F.filter(rules, lambda rule: F.startswith(path, rule["path"])), 0)


def _select_seed_hosts(
    hosts: DataFrame, host_rules: DataFrame, suspicious_keywords: Sequence[str]
) -> DataFrame:
    root_verdict = _first_matching_rule(F.col("rules"), F.lit("/"))["verdict"]
    is_suspicious = F.arrays_overlap(
        F.split("host", "[^a-z]+"),
        F.lit(list(suspicious_keywords)).cast("array<string>"),
    )
    is_blocked = F.coalesce(root_verdict == BLOCK, is_suspicious)
    has_allow_rule = is_true(F.exists("rules", lambda rule: rule["verdict"] == ALLOW))
    walk = F.when(is_blocked, DISTRUST).when(has_allow_rule, TRUST)
    return hosts.join(host_rules, "host", "left").select("host", walk.alias("walk"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
