"""Test license scanning against brute-force substring searches, and on modified license texts."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from changelake.llm.license_texts import LICENSE_NAMES, TEMPLATES, load_full_texts
from changelake.llm.licenses import scan_licenses
from changelake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    find_word_matches,
)


def get_longest_template(label):
    return max((template for name, template in TEMPLATES if name == label), key=len)


def brute_force_mentions(text, names):
    matches, mentions = find_word_matches(text), []
    for label, name in names:
        name_words = [match[0] for match in find_word_matches(name)]
        for start in range(len(matches) if name_words else 0):
            if [
                match[0] for match in matches[start : start + len(name_words)]
            ] == name_words:
                end = start + len(name_words)
                mentions.append(
                    (
                        label,
                        start,
                        end,
                        matches[start].start(),
                        matches[end - 1].end(),
                        1.0,
                    )
                )
    return sorted(mentions, key=lambda mention: mention[1:3])


@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=25))
@settings(database=None, deadline=None, max_examples=400)
def test_matching_statistics_equal_longest_matching_suffix_lengths(sequences, text):
    automaton = SuffixAutomaton(sequence.encode() for sequence in sequences)
    expected_lengths = [
        max(
            length
            for length in range(end + 1)
            if any(
                text[end - length : end] in reference for reference in ["", *sequences]
            )
        )
        for end in range(1, len(text) + 1)
    ]
    assert automaton.matching_statistics(text.encode())[1] == expected_lengths
    assert len(automaton.moves) <= 2 * sum(map(len, sequences)) + 1


def test_reports_every_license_name_occurrence_as_mention(spark):
    rng = random.Random(11)
    fragments = [
        "GNU general",
        "public",
        "License.",
        "the",
        "MIT",
        "apache",
        "cc",
        "by",
        "CC-BY",
        "é",
        "under",
        "nc",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "mit",
        "license",
        *(" ".join(rng.choices(fragments, k=60)) for _ in range(80)),
    ]
    texts += [template for _, template in TEMPLATES]
    for names in (
        LICENSE_NAMES,
        (
            *LICENSE_NAMES,
            ("one", "nc"),
            ("echo", "by by"),
            ("twin", "mit license"),
            ("void", "!"),
        ),
    ):
        result = collect_sorted_by_id(
            scan_licenses(documents(spark, texts), names=names)
        )
        assert [list(map(tuple, row.mentions)) for row in result] == [
            brute_force_mentions(text, names) for text in texts
        ]
        assert [row.n_words for row in result] == [
            len(find_word_matches(text)) for text in texts
        ]


def test_distinguishes_similar_templates(spark):
    texts = [f"Ünrelated start. {template}\nOther end" for _, template in TEMPLATES]
    for (label, template), row in zip(
        TEMPLATES, collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    ):
        assert [
            (span.label, row.text[span.start : span.end]) for span in row.spans
        ] == [(label, template.rstrip("./"))]
        assert row.score == 1


def test_chains_matches_across_edits_but_not_long_gaps_or_reordering(spark):
    bsd_text = get_longest_template("bsd-3-clause")
    mit_words = get_longest_template("mit").split()
    texts = [
        " * "
        + bsd_text.replace("the copyright holder", "Example Works Ltd").replace(
            "\n", "\n * 1. "
        ),
        get_longest_template("lgpl")
        .replace("version 3", "version 2.1")
        .replace("program", "library"),
        " ".join(mit_words[:40] + ["filler"] * 21 + mit_words[40:]),
        " ".join(mit_words[40:] + mit_words[:40]),
    ]
    result = collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    assert [[span.label for span in row.spans] for row in result] == [
        ["bsd-3-clause"],
        ["lgpl"],
        [],
        [],
    ]
    n_bsd_words = len(find_word_matches(bsd_text))
    n_mit_words = len(find_word_matches(" ".join(mit_words)))
    assert (
        result[0].score
        >= result[0].spans[0].coverage
        == (n_bsd_words - 3) / n_bsd_words
    )
    assert result[2].score == result[3].score == (n_mit_words - 40) / n_mit_words


def test_plain_and_edge_case_texts_have_no_license_matches(spark):
    result = scan_licenses(
        documents(spark, [*EDGE_CASE_TEXTS, generate_text(random.Random(12), 5000)])
    ).collect()
    assert {(len(row.mentions), len(row.spans), row.score) for row in result} == {
        (0, 0, 0.0)
    }


def test_scans_long_text_without_truncation(spark):
    text = (get_longest_template("isc") + " filler" * 200 + "\n") * 1000
    assert (
        len(scan_licenses(documents(spark, [text])).select("spans").first().spans)
        == 1000
    )


def test_full_license_text_matches_as_single_span(spark):
    labels, texts = zip(*load_full_texts())
    for label, row in zip(
        labels,
        collect_sorted_by_id(scan_licenses(documents(spark, texts))),
        strict=True,
    ):
        assert [span[:3] for span in row.spans] == [(label, 0, row.n_words)]


def test_detects_later_clauses_in_isolation(spark):
    clauses = {
        "mit": """The software is provided "as is", without warranty of any kind, express or implied, including but not
            limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no
            event shall the authors or copyright holders be liable for any claim, damages or other liability, whether
            in an action of contract, tort or otherwise, arising from, out of or in connection with the software""",
        "apache": """Trademarks. This License does not grant permission to use the trade names, trademarks, service
            marks, or product names of the Licensor, except as required for reasonable and customary use in describing
            the origin of the Work and reproducing the content of the NOTICE file""",
        "agpl": """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
            even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero
            General Public License for more details""",
    }
    for label, row in zip(
        clauses,
        collect_sorted_by_id(scan_licenses(documents(spark, clauses.values()))),
        strict=True,
    ):
        assert [span[:3] for span in row.spans] == [(label, 0, row.n_words)]


def test_detects_clause_when_match_extends_into_next_clause(spark):
    text = (
        get_longest_template("mit").replace("any person", "anyone")
        + " The software is provided"
    )
    assert [
        span.label for span in scan_licenses(documents(spark, [text])).first().spans
    ] == ["mit"]
