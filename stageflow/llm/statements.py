"""DuckDB reference SQL over ``documents`` for validating backoff scores and near-duplicate groups on small tables."""

_TEXTS_CTE = r"""
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
)"""

BACKOFF_SCORES_SQL = f"""
WITH {_TEXTS_CTE},
words AS (SELECT text_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
ngrams AS (
    SELECT *,
        lag(word) OVER in_order || ' ' || word AS bigram,
        lag(word, 2) OVER in_order || ' ' || lag(word) OVER in_order || ' ' || word AS trigram
    FROM words
    WINDOW in_order AS (PARTITION BY text_no ORDER BY place)
),
elsewhere AS (
    SELECT text_no, place,
        count(*) OVER () - count(*) OVER (PARTITION BY text_no) AS total,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, text_no) AS unigrams,
        count(bigram) OVER (PARTITION BY bigram) - count(bigram) OVER (PARTITION BY bigram, text_no) AS bigrams,
        count(trigram) OVER (PARTITION BY trigram) - count(trigram) OVER (PARTITION BY trigram, text_no) AS trigrams
    FROM ngrams
),
matches AS (
    SELECT text_no, place,
        sign(unigrams) + sign(bigrams) + sign(trigrams) AS matched,
        CASE
            WHEN trigrams > 0 THEN trigrams / lag(bigrams) OVER in_order
            WHEN bigrams > 0 THEN bigrams / lag(unigrams) OVER in_order
            ELSE greatest(unigrams, 1) / greatest(total, 1)
        END AS ratio
    FROM elsewhere
    WINDOW in_order AS (PARTITION BY text_no ORDER BY place)
)
SELECT doc_id,
    count(place) AS n_words,
    coalesce(sum(ln(ratio) + (least(place, 3) - matched) * ln(0.4)), 0) AS log_score,
    [count(*) FILTER (matched = 0), count(*) FILTER (matched = 1),
     count(*) FILTER (matched = 2), count(*) FILTER (matched = 3)] AS words_by_order,
    exp(-log_score / nullif(n_words, 0)) AS perplexity
FROM texts LEFT JOIN matches USING (text_no)
GROUP BY text_no, doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE {_TEXTS_CTE},
sets AS (
    SELECT text_no, doc_id, list_distinct([
        array_to_string([words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4]], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM texts
    WHERE doc_id IS NOT NULL
),
held AS MATERIALIZED (SELECT text_no, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM held AS one JOIN held AS other USING (shingle)
    GROUP BY one.text_no, one.doc_id, one.size, other.text_no, other.doc_id, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
