"""Test secret scanning against reference regexes and on held-out credentials. All credentials are synthetic."""

from __future__ import annotations

import math
import random
import re
import string

import pytest

from changelake.llm.grammars import infer_automaton
from changelake.llm.secret_scans import learn_formats, extract_credentials, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
)

CREDENTIALS_SCHEMA = "label string, value string"
# (prefix, alphabet, suffix length) for each synthetic credential format.
SECRET_FORMATS = {
    "access": ("AKIA", string.ascii_uppercase + string.digits, 16),
    "hex": ("", "0123456789abcdef", 24),
    "vendor": ("demo_key_", string.ascii_letters + string.digits, 30),
}


def credential(rng, label):
    prefix, alphabet, length = SECRET_FORMATS[label]
    return prefix + "".join(rng.choices(alphabet, k=length))


def pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    matches += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    matches += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(matches, key=lambda span: span[1])


def spans(row):
    return [secret[:3] for secret in row.secrets]


def test_state_merging_preserves_prefix_and_loops_over_suffix():
    rng = random.Random(18)
    automaton = infer_automaton(credential(rng, "access").encode() for _ in range(500))
    assert len(automaton.steps) == len("AKIA") + 1
    assert all(
        math.isclose(sum(math.exp(log_prob) for _, log_prob in state), 1)
        for state in automaton.steps
    )
    unseen = credential(rng, "access").encode()
    assert automaton.log_likelihood(unseen) == pytest.approx(
        16 * math.log(1 / 36) - 3.8, abs=1.5
    )
    assert (
        automaton.log_likelihood(unseen[::-1]) < automaton.log_likelihood(unseen) - 20
    )


def test_state_merging_infers_two_states_for_alternating_symbols():
    rng = random.Random(19)
    examples = [b"ab" * (1 + int(rng.expovariate(0.1))) for _ in range(300)]
    automaton = infer_automaton(examples)
    assert len(automaton.steps) == 2
    assert automaton.log_likelihood(b"ab" * 200) > automaton.log_likelihood(b"aabb" * 4)


def test_patterns_return_leftmost_matches_with_code_point_offsets(spark):
    rng = random.Random(20)
    fragments = [
        "token",
        "PassWd",
        "API_key",
        "apikey",
        "ſecret",
        "to\u212aen",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
    ]
    fragments += [
        "é😀",
        "x" * 7,
        "AKIA",
        "Z9" * 6,
        "0f" * 8,
        "a" * 31,
        "token=token = ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=80)) for _ in range(150)),
        "é " * 900_000 + "ab" * 16,
    ]
    docs = documents(spark, texts)
    rows = collect_sorted_by_id(
        scan_secrets(
            docs, learn_formats(table(spark, [], CREDENTIALS_SCHEMA), docs)
        ).drop("text")
    )
    assert list(map(spans, rows)) == [pattern_spans(text or "") for text in texts]
    assert {kind for row in rows for kind, _, _ in spans(row)} == {
        "assign",
        "access",
        "hex",
    }


def test_learned_formats_detect_unseen_credentials_without_false_positives(spark):
    rng = random.Random(21)
    training_rows = [
        (label, credential(rng, label)) for label in SECRET_FORMATS for _ in range(300)
    ]
    training_rows += [
        training_rows[0],
        (None, "x" * 20),
        ("hex", None),
        ("short", "abc"),
    ]
    injected_secrets = [
        (label, credential(rng, label)) for label in ("hex", "vendor") for _ in range(5)
    ]
    benign_text = "internationalisation /usr/share/documentation 2025-11-01T02 well-known-phrase AbstractFactoryBuilder"
    texts = [f"é {value}. {generate_text(rng, 50)}" for _, value in injected_secrets]
    texts += [f"{generate_text(rng, 300)} {benign_text}" for _ in range(100)]
    docs = documents(spark, texts)
    rows = collect_sorted_by_id(
        scan_secrets(
            docs,
            learn_formats(
                table(spark, training_rows, CREDENTIALS_SCHEMA),
                docs,
                examples_per_label=200,
            ),
        )
    )
    detected_secrets = [
        [(secret.format, row.text[secret.start : secret.end]) for secret in row.secrets]
        for row in rows
    ]
    assert detected_secrets == [[pair] for pair in injected_secrets] + [[]] * 100


def test_learns_formats_from_pattern_matches(spark):
    rng = random.Random(22)
    bare_credential = credential(rng, "hex")
    texts = [
        f"use {bare_credential} here",
        *(
            f"{generate_text(rng, 3000)} secret={credential(rng, 'hex')}"
            for _ in range(30)
        ),
    ]
    docs = documents(spark, texts)
    rows = collect_sorted_by_id(
        scan_secrets(docs, learn_formats(extract_credentials(docs), docs))
    )
    assert list(map(spans, rows)) == [
        [("learned", 4, 28)],
        *map(pattern_spans, texts[1:]),
    ]


def detect_learned_secrets(spark, rng, training_values, texts):
    docs = documents(spark, [*texts, *(generate_text(rng, 300) for _ in range(100))])
    formats = learn_formats(
        table(spark, [("key", value) for value in training_values], CREDENTIALS_SCHEMA),
        docs,
    )
    rows = collect_sorted_by_id(scan_secrets(docs, formats))
    assert not any(row.secrets for row in rows[len(texts) :])
    return [
        row.text[start:end]
        for row in rows
        for kind, start, end in spans(row)
        if kind == "learned"
    ]


@pytest.mark.parametrize(
    "shape", ["K#######", "K####.#####.#####", "K####=#####==", "K" + "#" * 20]
)
def test_detects_exact_spans_of_short_dotted_and_padded_credentials(spark, shape):
    rng = random.Random(23)
    # Synthetic test credentials.
    values = [
        re.sub("#", lambda _: rng.choice(SECRET_FORMATS["access"][1]), shape)
        for _ in range(303)
    ]
    texts = [f"use {values[0]} here", f"é {values[1]}.", f"setting.name={values[2]}"]
    assert detect_learned_secrets(spark, rng, values[3:], texts) == values[:3]


def test_scores_tokens_partially_matched_by_a_pattern(spark):
    rng = random.Random(24)
    # Synthetic test credentials.
    values = [
        f"demo_{rng.randbytes(16).hex()}_{rng.randbytes(3).hex()}" for _ in range(303)
    ]
    values += [credential(rng, "vendor") for _ in range(301)]
    texts = [
        f"use {values[0]} here",
        f"my_token={values[1]}",
        credential(rng, "access") + values[-1],
    ]
    assert detect_learned_secrets(spark, rng, values[3:-1], texts) == [
        values[0],
        values[-1],
    ]
