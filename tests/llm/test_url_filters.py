"""Test URL rules against a brute-force scan and link scores against exact PageRank. All hosts are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from changelake.llm.queries import URL_RULES
from changelake.llm.url_filters import (
    filter_urls,
    extract_host_edges,
    compute_host_scores,
)
from tests.llm.corpora import collect_sorted_by_id, lowercase_ascii, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"


def apply_url_rules(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = lowercase_ascii(host)
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if (host == domain or host.endswith("." + domain))
        and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, None, None))
    return host, path, rule, verdict


def reference_page_rank(edges, seeds, hosts, damping):
    restart = np.array([host in seeds for host in hosts]) / len(seeds)
    adjacency = np.array(
        [[(src, dst) in edges for dst in hosts] for src in hosts], float
    )
    transitions = np.array(
        [row / row.sum() if row.any() else restart for row in adjacency]
    )
    return np.linalg.solve(
        np.eye(len(hosts)) - damping * transitions.T, (1 - damping) * restart
    ) * len(seeds)


def test_longest_matching_rule_takes_precedence(spark):
    hosts = [
        "example.net",
        "A.Example.NET",
        "net",
        "badexample.net",
        "example.com",
        "x.org",
        "net.x",
    ]
    hosts += ["a.net:80", "İ.net", ""]
    suffixes = [
        "",
        "/",
        "/en/1",
        "/EN/1",
        "/en",
        "/de/x?y=/en/",
        "/fr/#z",
        "?q=/en/",
        "#/fr/",
        "/en/\nx://b.org/fr/",
    ]
    urls = [None, "", "example.net/en/", "://", "http://" + "a." * 50_000 + "net/"]
    urls += [f"https://{host}{suffix}" for host in hosts for suffix in suffixes]
    rules = [
        *URL_RULES,
        ("x.org", "/de/", "allow"),
        ("x.org", "/de/", "block"),
        ("net.x", "", "allow"),
    ]
    edge_case_rules = [
        ("NET.x", None, "allow"),
        rules[0],
        (None, "/", "block"),
        ("com", "/", None),
    ]
    rules_df = table(spark, [*rules[:-1], *edge_case_rules], RULES_SCHEMA)
    rows = collect_sorted_by_id(
        filter_urls(
            table(spark, [(*page, None) for page in enumerate(urls)], PAGES_SCHEMA),
            rules_df,
        ),
        "page_id",
    )
    expected = [apply_url_rules(url, rules) for url in urls]
    assert [
        (row.host, row.path, row.rule, row.rule and row.verdict) for row in rows
    ] == expected
    assert rows[0].verdict == "allow"


def test_extracts_edges_only_from_external_links(spark):
    html = """<A class="x" HREF = 'HTTP://One.test/a'> <a href=//two.test> <a href="/local">
              <a href="https://self.test/"> <img src="http://image.test/"> <a data-href="http://data.test/">
              <a href="https://one.test?x">"""
    pages = [
        (1, "http://self.test/", "<a " * 100_000 + html),
        (2, None, html),
        (3, "http://other.test", None),
    ]
    edges = extract_host_edges(table(spark, pages, PAGES_SCHEMA)).collect()
    assert sorted(edges) == [("self.test", "one.test"), ("self.test", "two.test")]


def test_host_scores_match_forward_and_reverse_personalised_page_rank(spark):
    rng = random.Random(13)
    hosts = [f"h{i}" for i in range(90)]
    edges = {tuple(rng.sample(hosts, 2)) for _ in range(120)} | {
        (host, "h0") for host in hosts[30:]
    }
    seeds = [
        ("h1", "trust"),
        ("h40", "trust"),
        ("h40", "trust"),
        ("h0", "distrust"),
        ("h5", "distrust"),
        ("h6", None),
    ]
    edges_df = table(spark, sorted(edges), "host string, linked string")
    seeds_df = table(spark, seeds, "host string, walk string")
    scores = {
        row.host: row[1:]
        for row in compute_host_scores(
            edges_df, seeds_df, damping=0.4, links_per_row=10
        ).collect()
    }
    trust, distrust = zip(*(scores.get(host, (0, 0)) for host in hosts))
    assert trust == pytest.approx(
        reference_page_rank(edges, {"h1", "h40"}, hosts, 0.4), abs=0.002
    )
    assert distrust == pytest.approx(
        reference_page_rank({edge[::-1] for edge in edges}, {"h0", "h5"}, hosts, 0.4),
        abs=0.002,
    )


def test_distrust_propagates_only_backwards_along_links(spark):
    outlinks = {
        "bad.test": ["victim.test"],
        "farm.test": ["bad.test"],
        "feeder.test": ["farm.test"],
        "tout.test": ["lucky-casino.test"],
        "good.test": ["news.test"],
        "news.test": ["bad.test"],
        "victim.test": [],
        "roads.test": [],
    }
    pages = [
        (
            None,
            f"http://{host}/",
            "".join(f'<a href="http://{dst}/">' for dst in outlinks[host]),
        )
        for host in outlinks
    ]
    rules_df = table(
        spark, [("bad.test", "/", "block"), ("good.test", "/", "allow")], RULES_SCHEMA
    )
    rows = filter_urls(table(spark, pages, PAGES_SCHEMA), rules_df).collect()
    blocked_hosts = {row.host for row in rows if row.verdict == "block"}
    assert blocked_hosts == {"bad.test", "farm.test", "feeder.test", "tout.test"}


def test_isolated_seeds_do_not_change_link_chain_verdicts(spark):
    chain = ["bad.net", "farm.test", "feeder.test", "tout.test"]
    pages = [
        (depth, f"http://{chain[depth]}/", f'<a href="http://{chain[depth - 1]}/">')
        for depth in (1, 2, 3)
    ]
    rules_df = table(spark, [("net", "/", "block")], RULES_SCHEMA)
    for num_isolated in (0, 10_000):
        isolated_df = spark.range(num_isolated).selectExpr(
            "-id", "concat('http://h', id, '.net/')", "''"
        )
        rows = collect_sorted_by_id(
            filter_urls(
                table(spark, pages, PAGES_SCHEMA).union(isolated_df), rules_df
            ).where("page_id > 0"),
            "page_id",
        )
        assert [row.verdict for row in rows] == ["block"] * 3
        scale = (num_isolated + 1) / (
            num_isolated + sum(0.85**depth for depth in range(4))
        )
        assert [row.distrust for row in rows] == pytest.approx(
            [scale * 0.85**depth for depth in (1, 2, 3)]
        )
