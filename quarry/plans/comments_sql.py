"""Reference SQL (DuckDB dialect) for the comment jobs, used by the tests."""

from __future__ import annotations

from itertools import combinations

LABELS = ["identity_hate", "insult", "obscene", "severe_toxic", "threat", "toxic"]

CLEAN_TEXT = r"""trim(regexp_replace(regexp_replace(lower(
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(comment_text,
        '<[^>]*>', '', 'g'),
        '(?i)https?://\S+', '', 'g'),
        '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}', '', 'g'),
        '(?i)\[\[User:[^\]]*\]\]', '', 'g')),
    '\p{Nd}', '#', 'g'), '\s+', ' ', 'g'))"""

CLEAN_CTE = f"clean AS (SELECT *, {CLEAN_TEXT} AS clean_text FROM comments)"

TOKENS_CTE = CLEAN_CTE + r""",
tok_lists AS (SELECT comment_id, regexp_extract_all(clean_text, '[\p{L}\p{Nd}_]{2,}') AS toks FROM clean),
tokens AS (SELECT comment_id, unnest(toks) AS term, unnest(range(len(toks))) AS pos FROM tok_lists)"""

VOCAB_CTE = TOKENS_CTE + """,
term_counts AS (SELECT term, count(*) AS count, count(DISTINCT comment_id) AS docs FROM tokens GROUP BY term),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY count DESC, term) AS INTEGER) AS id, count, docs
          FROM term_counts WHERE count >= 5)"""

TFIDF_CTE = TOKENS_CTE + """,
tf AS (SELECT comment_id, term, CAST(count(*) AS INTEGER) AS tf FROM tokens GROUP BY comment_id, term),
n_docs AS (SELECT count(*) AS n FROM comments),
idf AS (SELECT term, ln((1 + n) / (1 + count(*))) + 1 AS idf FROM tf, n_docs GROUP BY term, n),
raw AS (SELECT comment_id, term, tf, tf * idf AS w FROM tf JOIN idf USING (term)),
tfidf AS (SELECT comment_id, term, tf, w / sqrt(sum(w * w) OVER (PARTITION BY comment_id)) AS weight FROM raw)"""

COMMENT_NORMALIZE_SQL = f"WITH {CLEAN_CTE} SELECT comment_id, clean_text FROM clean"

COMMENT_TEXT_STATISTICS_SQL = r"""
WITH base AS (
  SELECT comment_id, comment_text AS t, regexp_extract_all(comment_text, '\S+') AS words FROM comments
), counted AS (
  SELECT comment_id,
         CAST(length(t) AS INTEGER) AS n_chars,
         CAST(len(words) AS INTEGER) AS n_words,
         CAST(len(list_distinct(list_transform(words, lambda x: lower(x)))) AS INTEGER) AS n_unique,
         CAST(length(t) - length(regexp_replace(t, '\p{Lu}', '', 'g')) AS INTEGER) AS n_upper,
         CAST(length(t) - length(regexp_replace(t, '[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]', '', 'g')) AS INTEGER) AS n_punct,
         CAST((length(t) - length(replace(t, ':)', ''))) / 2
            + (length(t) - length(replace(t, ':(', ''))) / 2
            + (length(t) - length(replace(t, ':-)', ''))) / 3
            + (length(t) - length(replace(t, ';)', ''))) / 2
            + (length(t) - length(replace(t, ':D', ''))) / 2
            + (length(t) - length(replace(t, 'xD', ''))) / 2 AS INTEGER) AS n_smileys
  FROM base
)
SELECT *, CASE WHEN n_chars > 0 THEN n_upper / n_chars END AS caps_ratio,
          CASE WHEN n_words > 0 THEN n_unique / n_words END AS unique_ratio
FROM counted"""

COMMENT_ENTITIES_SQL = r"""
WITH stages AS (
  SELECT comment_id, regexp_replace(comment_text, '<[^>]*>', '', 'g') AS s1 FROM comments
), stages2 AS (
  SELECT comment_id, s1, regexp_replace(s1, '(?i)https?://\S+', '', 'g') AS s2 FROM stages
), stages3 AS (
  SELECT comment_id, s1, s2,
         regexp_replace(s2, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}', '', 'g') AS s3 FROM stages2
), found AS (
  SELECT comment_id, 'link' AS kind, unnest(regexp_extract_all(s1, '(?i)https?://\S+')) AS value FROM stages3
  UNION ALL
  SELECT comment_id, 'ip', unnest(regexp_extract_all(s2, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')) FROM stages3
  UNION ALL
  SELECT comment_id, 'user', regexp_extract(unnest(regexp_extract_all(s3, '(?i)\[\[User:[^\]]*\]\]')),
                                            '(?i)^\[\[User:([^\]|]*)', 1) FROM stages3
), counts AS (
  SELECT kind, value, count(*) AS mentions, count(DISTINCT comment_id) AS comments FROM found GROUP BY kind, value
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY mentions DESC, value) AS rank FROM counts
)
SELECT kind, CAST(rank AS INTEGER) AS rank, value, mentions, comments FROM ranked WHERE rank <= 20"""

COMMENT_VOCABULARY_SQL = f"WITH {VOCAB_CTE} SELECT term, id, count, docs FROM vocab"

COMMENT_TFIDF_SQL = f"WITH {TFIDF_CTE} SELECT comment_id, term, tf, weight FROM tfidf"

_LABEL_ROWS = " UNION ALL ".join(
    f"SELECT comment_id, '{lab}' AS label FROM comments WHERE {lab} = 1" for lab in LABELS)

COMMENT_TOP_TERMS_BY_LABEL_SQL = f"""WITH {TFIDF_CTE},
label_rows AS ({_LABEL_ROWS}),
sizes AS (SELECT label, count(*) AS n FROM label_rows GROUP BY label),
sums AS (SELECT label, term, sum(CASE WHEN weight < 0.1 THEN 0 ELSE weight END) AS s
         FROM tfidf JOIN label_rows USING (comment_id) GROUP BY label, term),
means AS (SELECT label, term, s / n AS mean_weight FROM sums JOIN sizes USING (label)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY mean_weight DESC, term) AS rank FROM means)
SELECT label, CAST(rank AS INTEGER) AS rank, term, mean_weight FROM ranked WHERE rank <= 10"""

COMMENT_TERM_LOG_RATIO_SQL = f"""WITH {VOCAB_CTE},
present AS (SELECT DISTINCT t.comment_id, t.term, c.toxic FROM tokens t JOIN comments c USING (comment_id)
            WHERE c.toxic IS NOT NULL),
pq AS (SELECT v.term,
              1 + count(*) FILTER (WHERE p.toxic = 1) AS p,
              1 + count(*) FILTER (WHERE p.toxic = 0) AS q
       FROM vocab v LEFT JOIN present p USING (term) GROUP BY v.term)
SELECT term, p, q, ln((p / sum(p) OVER ()) / (q / sum(q) OVER ())) AS r FROM pq"""

_PAIR_ROWS = " UNION ALL ".join(
    f"""SELECT '{a}' AS label_a, '{b}' AS label_b,
       count(*) FILTER (WHERE {a} = 1 AND {b} = 1) AS n11, count(*) FILTER (WHERE {a} = 1 AND {b} = 0) AS n10,
       count(*) FILTER (WHERE {a} = 0 AND {b} = 1) AS n01, count(*) FILTER (WHERE {a} = 0 AND {b} = 0) AS n00
       FROM full_rows""" for a, b in combinations(LABELS, 2))

COMMENT_LABEL_ASSOCIATION_SQL = f"""WITH full_rows AS (
  SELECT * FROM comments WHERE {' AND '.join(f'{lab} IS NOT NULL' for lab in LABELS)}
), cells AS ({_PAIR_ROWS}
), m AS (
  SELECT *, CAST(n11 + n10 + n01 + n00 AS DOUBLE) AS n, CAST(n11 + n10 AS DOUBLE) AS r1,
         CAST(n01 + n00 AS DOUBLE) AS r0, CAST(n11 + n01 AS DOUBLE) AS c1, CAST(n10 + n00 AS DOUBLE) AS c0 FROM cells
)
SELECT label_a, label_b, n11,
       CASE WHEN r1 * r0 * c1 * c0 > 0 THEN (n11 * n00 - n10 * n01) / sqrt(r1 * r0 * c1 * c0) END AS phi,
       CASE WHEN r1 * r0 * c1 * c0 > 0 THEN
         power(greatest(abs(n11 - r1 * c1 / n) - 0.5, 0), 2)
           * (n / (r1 * c1) + n / (r1 * c0) + n / (r0 * c1) + n / (r0 * c0)) END AS chi2
FROM m"""

COMMENT_REPOSTS_SQL = f"""WITH {CLEAN_CTE},
keyed AS (SELECT comment_id, clean_text FROM clean WHERE clean_text <> ''),
groups AS (SELECT clean_text, count(*) AS group_size, min(comment_id) AS first_id FROM keyed GROUP BY clean_text)
SELECT comment_id, group_size, first_id FROM keyed JOIN groups USING (clean_text) WHERE group_size >= 2"""

COMMENT_SEQUENCES_SQL = f"""WITH {VOCAB_CTE},
seq AS (SELECT comment_id, list(id ORDER BY pos) AS ids FROM tokens JOIN vocab USING (term) GROUP BY comment_id),
full_seq AS (SELECT c.comment_id, coalesce(s.ids, []::INTEGER[]) AS ids FROM comments c LEFT JOIN seq s USING (comment_id))
SELECT comment_id,
       list_concat(list_transform(range(100 - len(list_slice(ids, 1, 100))), lambda x: CAST(0 AS INTEGER)),
                   list_slice(ids, 1, 100)) AS ids,
       CAST(len(ids) AS INTEGER) AS length
FROM full_seq"""
