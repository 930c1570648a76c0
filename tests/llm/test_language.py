"""Test language ID against a naive Bayes reference over unhashed n-grams, and on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from changelake.llm.language import identify_language, train_language_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
)


def ngrams(text):
    words = "".join(char.lower() if char.isalpha() else " " for char in text).split()
    candidates = (
        f" {word} "[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) + 3 - n)
    )
    return Counter(ngram for ngram in candidates if ngram != " ")


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(9)
    languages = rng.choices(list(SYLLABLES), [6, 2, 1, 1], k=200)
    return [
        (doc_id, generate_text(rng, 40, lang), lang, "web")
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_language_model(
        table(spark, [*examples, (900, "qqq", None, None), (901, None, "xx", None)]),
        hash_bits=20,
    )


def test_posteriors_match_unhashed_ngram_reference(spark, examples, model):
    counts_by_lang = {
        lang: ngrams(" ".join(text for _, text, label, _ in examples if label == lang))
        for lang in SYLLABLES
    }
    vocabulary = set().union(*counts_by_lang.values())
    n_singletons = sum(
        sum(counts[ngram] for counts in counts_by_lang.values()) == 1
        for ngram in vocabulary
    )
    unseen_rate = (n_singletons + 1) / (
        sum(
            counts.total() + 0.1 * len(vocabulary) for counts in counts_by_lang.values()
        )
        + 1
    )
    texts = ["e", "s h", "g", "a l", "ed os", "r", "in", "er ei", "ja ge"]
    for text, row in zip(
        texts, collect_sorted_by_id(identify_language(documents(spark, texts), model))
    ):
        joint = {
            lang: sum(example[2] == lang for example in examples)
            * math.prod(
                ((counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocabulary)))
                ** frequency
                for ngram, frequency in ngrams(text).items()
                if ngram in vocabulary
            )
            for lang, counts in counts_by_lang.items()
        }
        assert row.lang_pred == max(joint, key=joint.get)
        unknown_likelihood = math.prod(
            0.5 / (len(vocabulary) if ngram in vocabulary else unseen_rate)
            for ngram in ngrams(text).elements()
        )
        unknown_joint = len(examples) / 99 * unknown_likelihood
        assert row.score == pytest.approx(
            max(joint.values()) / (sum(joint.values()) + unknown_joint), rel=1e-3
        )


def test_classifies_held_out_texts_of_any_length(spark, model):
    rng = random.Random(10)
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (4, 30, 300)] + [
        ("ru", 100_000)
    ]
    texts = [generate_text(rng, n_words, lang) for lang, n_words in cases]
    texts.append(
        generate_text(rng, 2000, "de") + generate_text(rng, 9000, "es").upper()
    )
    predictions = collect_sorted_by_id(
        identify_language(documents(spark, texts), model).drop("text")
    )
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in cases] + [
        "es"
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ("de", "en", "es", "ru")
    for text, row in zip(
        EDGE_CASE_TEXTS,
        collect_sorted_by_id(
            identify_language(documents(spark, EDGE_CASE_TEXTS), model)
        ),
    ):
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_unknown_scripts_and_noise_score_low_but_mostly_known_text_scores_high(
    spark, model
):
    texts = [
        "αυτό είναι ελληνικά",
        "これは日本語です",
        "xqzv bkxm vvqz",
        generate_text(random.Random(1), 30) + " ελληνικά xqzv",
    ]
    predictions = collect_sorted_by_id(
        identify_language(documents(spark, texts), model)
    )
    assert [round(row.score, 3) for row in predictions] == [0, 0, 0, 1]
    assert {row.lang_pred for row in predictions} <= set(model.languages)


def test_duplicate_examples_do_not_change_ngram_probabilities(spark, examples, model):
    skewed_model = train_language_model(
        table(spark, examples + [examples[0]] * 500), hash_bits=20
    )
    assert np.array_equal(skewed_model.log_probabilities, model.log_probabilities)


def test_sample_limit_preserves_rare_languages_and_priors(spark, examples, model):
    sampled_model = train_language_model(table(spark, examples), texts_per_language=15)
    assert sampled_model.languages == model.languages
    assert np.allclose(sampled_model.log_priors, model.log_priors)


def test_breaks_language_ties_alphabetically(spark):
    tied_model = train_language_model(
        table(spark, [(1, "same", "b", None), (2, "same", "a", None)])
    )
    assert identify_language(documents(spark, ["same"]), tied_model).first()[-2:] == (
        "a",
        pytest.approx(0.5, abs=1e-4),
    )


def test_language_is_undetermined_without_training_data(spark):
    assert identify_language(
        documents(spark, ["text"]), train_language_model(table(spark, []))
    ).first()[-2:] == ("und", 0)


def test_duplicates_and_null_texts_do_not_reduce_sample_size(spark, examples, model):
    for text in (examples[0][1], None):
        duplicates_df = (
            table(spark, [(0, text, examples[0][2], "web")])
            .crossJoin(spark.range(20_000))
            .drop("id")
        )
        skewed_model = train_language_model(
            table(spark, examples).union(duplicates_df),
            hash_bits=20,
            texts_per_language=len(examples),
        )
        assert np.array_equal(skewed_model.log_probabilities, model.log_probabilities)
        row_counts = Counter(lang for _, _, lang, _ in examples) + Counter(
            {examples[0][2]: 20_000}
        )
        expected_priors = [
            0.99 * row_counts[lang] / row_counts.total() for lang in model.languages
        ]
        assert np.exp(skewed_model.log_priors[:-1]) == pytest.approx(expected_priors)
