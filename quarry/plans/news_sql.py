"""Reference SQL (DuckDB dialect) for the news-pair jobs, used by the tests."""

NEWS_PAIR_SIMILARITY_SQL = r"""
WITH w AS (
  SELECT pair_id, title1, title2, regexp_extract_all(lower(title1), '\S+') AS w1,
         regexp_extract_all(lower(title2), '\S+') AS w2 FROM news_pairs
), counts AS (
  SELECT word, count(*) AS n FROM (SELECT unnest(w1) AS word FROM w UNION ALL SELECT unnest(w2) FROM w) GROUP BY word
), d AS (
  SELECT pair_id, title1, title2, list_distinct(w1) AS d1, list_distinct(w2) AS d2 FROM w
), pw AS (
  SELECT pair_id, unnest(list_distinct(list_concat(d1, d2))) AS word, d1, d2 FROM d
), weighted AS (
  SELECT pair_id,
         sum(CASE WHEN list_contains(d1, word) AND list_contains(d2, word) THEN 2.0 / (n + 5000) ELSE 0 END) AS sw,
         sum((CASE WHEN list_contains(d1, word) THEN 1.0 / (n + 5000) ELSE 0 END)
           + (CASE WHEN list_contains(d2, word) THEN 1.0 / (n + 5000) ELSE 0 END)) AS tw
  FROM pw JOIN counts USING (word) GROUP BY pair_id
)
SELECT pair_id,
  CASE WHEN len(d1) + len(d2) > 0 THEN 2.0 * len(list_intersect(d1, d2)) / (len(d1) + len(d2)) ELSE 0 END AS share,
  CASE WHEN coalesce(tw, 0) > 0 THEN sw / tw ELSE 0 END AS weighted_share,
  CASE WHEN len(list_distinct(list_concat(d1, d2))) > 0
       THEN len(list_intersect(d1, d2)) / len(list_distinct(list_concat(d1, d2))) ELSE 0 END AS jaccard,
  CAST(levenshtein(lower(trim(title1)), lower(trim(title2))) AS INTEGER) AS levenshtein
FROM d LEFT JOIN weighted USING (pair_id)"""

NEWS_PAIR_LABEL_INFERENCE_SQL = """
WITH known AS (
  SELECT tid1, tid2, label FROM news_pairs WHERE label IN ('agreed', 'disagreed', 'unrelated')
), both_orders AS (
  SELECT tid1, tid2, label FROM known UNION ALL SELECT tid2, tid1, label FROM known
), edges AS (
  SELECT tid1, tid2, max(CASE label WHEN 'disagreed' THEN 3 WHEN 'agreed' THEN 2 ELSE 1 END) AS p
  FROM both_orders GROUP BY tid1, tid2
), stance AS (
  SELECT * FROM edges WHERE p >= 2
), hops AS (
  SELECT l.tid1 AS a, r.tid2 AS c, CASE WHEN l.p = 3 OR r.p = 3 THEN 3 ELSE 2 END AS p
  FROM stance l JOIN stance r ON l.tid2 = r.tid1
  WHERE l.tid1 <> r.tid2 AND NOT (l.p = 3 AND r.p = 3)
), inferred AS (
  SELECT a, c, max(p) AS p FROM hops GROUP BY a, c
), names(p, label) AS (VALUES (3, 'disagreed'), (2, 'agreed'), (1, 'unrelated'))
SELECT tid1, tid2, label, 'given' AS source FROM edges JOIN names USING (p)
UNION ALL
SELECT a AS tid1, c AS tid2, label, 'inferred' AS source FROM inferred JOIN names USING (p)
WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.tid1 = inferred.a AND e.tid2 = inferred.c)"""
