"""Independent DuckDB reference implementations of the queries that can be expressed in SQL."""

_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = f"regexp_extract_all({_LOWERCASE_TEXT}, '[^{_SEPARATOR_CHARS}]+')"
_WORD_NGRAMS = "[array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS} AS words, regexp_extract_all({_LOWERCASE_TEXT}, '[{_SEPARATOR_CHARS}]*[^{_SEPARATOR_CHARS}]+') AS words_with_gaps
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 13) AS width FROM benchmark WHERE width > 0
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first_word, unnest({_WORD_NGRAMS}) AS passage
    FROM (SELECT doc_id, words, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM docs)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
    FROM passages JOIN (SELECT item_id, width, unnest({_WORD_NGRAMS}) AS passage FROM items) USING (passage)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY doc_id
), stretches AS (
    SELECT doc_id, min(word) AS first_word, max(word) AS last_word
    FROM (SELECT *, word - dense_rank() OVER (PARTITION BY doc_id ORDER BY word) AS stretch FROM hit_words)
    GROUP BY doc_id, stretch
), spanned AS (
    SELECT doc_id, string_agg(
        concat_ws(':',
            length(array_to_string(words_with_gaps[:first_word], '')) - length(words[first_word]),
            length(array_to_string(words_with_gaps[:last_word], ''))),
        ',' ORDER BY first_word) AS spans
    FROM stretches JOIN docs USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), FALSE) AS contaminated,
    coalesce(spans, '') AS spans
FROM docs LEFT JOIN hits USING (doc_id) LEFT JOIN spanned USING (doc_id)
"""
