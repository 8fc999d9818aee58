"""DuckDB reference queries for testing the parts of the corpus reports that SQL can express."""

BASE_LICENSE_PLACES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
phrases(phrase, label) AS (VALUES
    (['under', 'the', 'mit', 'license'], 'mit'),
    (['apache', 'license', 'version', '2'], 'apache-2'),
    (['cc', 'by', 'nc'], 'cc-by-nc')),
places AS (
    SELECT doc_id, label, unnest(list_filter(
        range(len(words)), lambda i: words[i + 1:i + len(phrase)] = phrase)) AS word
    FROM worded JOIN phrases ON list_has_all(words, phrase))
SELECT doc_id, len(words) AS n_words, count(word) AS n_base,
    min(word) AS first_word, max(word) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""
