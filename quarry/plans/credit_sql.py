"""Reference SQL (DuckDB dialect) stating what the credit queries return.

Queries whose results rest on tail probabilities or random draws are checked
by properties in the test-suite instead.
"""

CREDIT_FEATURES_BUILD_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications),
m AS (
  SELECT bureau_id,
         sum(CASE WHEN status IN ('1','2','3','4','5') THEN 1 ELSE 0 END) AS late,
         sum(CASE WHEN status <> 'X' THEN 1 ELSE 0 END) AS known
  FROM (SELECT DISTINCT * FROM bureau_months) GROUP BY 1
), c AS (
  SELECT b.app_id, count(*) AS n_credits,
         sum(CASE WHEN credit_active = 'Active' THEN 1 ELSE 0 END) AS n_active,
         sum(amt_credit_sum) AS sum_credit, max(amt_credit_sum_overdue) AS max_overdue,
         avg(days_credit) AS mean_days_credit, sum(late) AS late, sum(known) AS known
  FROM bureau_credits b LEFT JOIN m USING (bureau_id)
  WHERE b.app_id IN (SELECT app_id FROM a) GROUP BY 1
)
SELECT a.app_id, a.target, coalesce(c.n_credits, 0)::BIGINT AS n_credits,
       coalesce(c.n_active, 0)::BIGINT AS n_active, c.sum_credit, c.max_overdue, c.mean_days_credit,
       CASE WHEN c.known > 0 THEN c.late / c.known END AS late_share,
       CASE WHEN a.amt_income <> 0 THEN a.amt_credit / a.amt_income END AS credit_income_ratio,
       CASE WHEN a.days_birth <> 0 THEN (CASE WHEN a.days_employed <> 365243 THEN a.days_employed END)
            / a.days_birth END AS employed_ratio
FROM a LEFT JOIN c USING (app_id)"""

CREDIT_STATUS_FIRST_LAST_SQL = """
WITH m AS (SELECT bureau_id, months_balance, max(status) AS status FROM bureau_months
           WHERE status IS NOT NULL GROUP BY 1, 2)
SELECT bureau_id, min(months_balance) AS first_month, arg_min(status, months_balance) AS first_status,
       max(months_balance) AS last_month, arg_max(status, months_balance) AS last_status, count(*) AS n_months
FROM m GROUP BY 1"""

CREDIT_TARGET_ENCODING_SQL = """
WITH t AS (SELECT * FROM applications WHERE target IS NOT NULL),
p AS (SELECT avg(target) AS prior FROM t),
l AS (SELECT org_type, count(*) AS n, sum(target) AS s FROM t WHERE org_type IS NOT NULL GROUP BY 1)
SELECT a.app_id, a.org_type, coalesce((l.s + 10 * p.prior) / (l.n + 10), p.prior) AS org_type_te
FROM applications a CROSS JOIN p LEFT JOIN l ON a.org_type = l.org_type"""

CREDIT_SIGMOID_TARGET_ENCODING_SQL = """
WITH t AS (SELECT * FROM applications WHERE target IS NOT NULL),
p AS (SELECT avg(target) AS prior FROM t),
l AS (SELECT org_type, count(*) AS n, avg(target) AS m FROM t WHERE org_type IS NOT NULL GROUP BY 1)
SELECT a.app_id,
       coalesce((1 / (1 + exp(-(l.n - 100) / 10.0))) * l.m + (1 - 1 / (1 + exp(-(l.n - 100) / 10.0))) * p.prior,
                p.prior) AS org_type_te
FROM applications a CROSS JOIN p LEFT JOIN l ON a.org_type = l.org_type"""

CREDIT_FREQUENCY_ENCODING_SQL = """
WITH tr AS (SELECT * FROM applications WHERE target IS NOT NULL),
te AS (SELECT * FROM applications WHERE target IS NULL),
o1 AS (SELECT org_type AS lvl, count(*) AS n FROM tr GROUP BY 1),
o2 AS (SELECT org_type AS lvl, count(*) AS n FROM te GROUP BY 1),
e1 AS (SELECT education AS lvl, count(*) AS n FROM tr GROUP BY 1),
e2 AS (SELECT education AS lvl, count(*) AS n FROM te GROUP BY 1)
SELECT a.app_id, coalesce(o1.n, o2.n, 0)::BIGINT AS org_type_freq, coalesce(e1.n, e2.n, 0)::BIGINT AS education_freq
FROM applications a
LEFT JOIN o1 ON a.org_type IS NOT DISTINCT FROM o1.lvl LEFT JOIN o2 ON a.org_type IS NOT DISTINCT FROM o2.lvl
LEFT JOIN e1 ON a.education IS NOT DISTINCT FROM e1.lvl LEFT JOIN e2 ON a.education IS NOT DISTINCT FROM e2.lvl"""

CREDIT_WOE_ENCODING_SQL = """
WITH t AS (SELECT * FROM applications WHERE target IS NOT NULL),
tot AS (SELECT sum(target) AS P, sum(1 - target) AS N FROM t)
SELECT org_type, sum(target)::BIGINT AS pos, sum(1 - target)::BIGINT AS neg,
       ln(((sum(target) + 1) / (any_value(P) + 2)) / ((sum(1 - target) + 1) / (any_value(N) + 2))) AS woe
FROM t CROSS JOIN tot GROUP BY org_type"""

CREDIT_LEAVE_ONE_OUT_ENCODING_SQL = """
WITH t AS (SELECT * FROM applications WHERE target IS NOT NULL),
p AS (SELECT avg(target) AS prior FROM t),
l AS (SELECT org_type, count(*) AS n, sum(target) AS s FROM t GROUP BY 1)
SELECT a.app_id,
       CASE WHEN a.target IS NOT NULL THEN (CASE WHEN l.n > 1 THEN (l.s - a.target) / (l.n - 1) ELSE p.prior END)
            WHEN a.org_type IS NOT NULL AND l.n IS NOT NULL THEN l.s / l.n ELSE p.prior END AS org_type_loo
FROM applications a CROSS JOIN p LEFT JOIN l ON a.org_type IS NOT DISTINCT FROM l.org_type"""

CREDIT_ORDERED_TARGET_ENCODING_SQL = """
WITH t AS (SELECT * FROM applications WHERE target IS NOT NULL),
p AS (SELECT avg(target) AS prior FROM t),
run AS (
  SELECT app_id,
         coalesce(sum(target) OVER w, 0) AS s, coalesce(count(*) OVER w, 0) AS n
  FROM t WINDOW w AS (PARTITION BY org_type ORDER BY app_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
l AS (SELECT org_type, count(*) AS n, sum(target) AS s FROM t GROUP BY 1)
SELECT a.app_id,
       CASE WHEN a.target IS NOT NULL THEN (run.s + p.prior) / (run.n + 1)
            ELSE (coalesce(l.s, 0) + p.prior) / (coalesce(l.n, 0) + 1) END AS org_type_ots
FROM applications a CROSS JOIN p LEFT JOIN run USING (app_id)
LEFT JOIN l ON a.org_type IS NOT DISTINCT FROM l.org_type"""

CREDIT_ONE_HOT_SQL = """
WITH long AS (
  SELECT app_id, target, 'contract_type' AS "column", contract_type AS v FROM applications
  UNION ALL SELECT app_id, target, 'gender', gender FROM applications
), levels AS (
  SELECT DISTINCT "column", coalesce(v, 'nan') AS level FROM long WHERE target IS NOT NULL
  UNION SELECT 'contract_type', 'nan' UNION SELECT 'gender', 'nan'
)
SELECT app_id, "column", level, CAST(coalesce(v, 'nan') = level AS INTEGER) AS value
FROM long JOIN levels USING ("column")"""

CREDIT_CATEGORY_DRIFT_SQL = """
WITH long AS (
  SELECT target IS NULL AS test, unnest(['contract_type','gender','own_car','education','org_type','weekday_start']) AS "column",
         unnest([contract_type, gender, own_car, education, org_type, weekday_start]) AS v
  FROM applications
), lv AS (
  SELECT "column", v, sum(CASE WHEN NOT test THEN 1 ELSE 0 END) AS tr, sum(CASE WHEN test THEN 1 ELSE 0 END) AS te
  FROM long WHERE v IS NOT NULL GROUP BY 1, 2
), nt AS (SELECT count(*) AS n FROM applications WHERE target IS NULL)
SELECT "column", sum(CASE WHEN tr > 0 THEN 1 ELSE 0 END)::BIGINT AS train_levels,
       sum(CASE WHEN te > 0 THEN 1 ELSE 0 END)::BIGINT AS test_levels,
       sum(CASE WHEN te > 0 AND tr = 0 THEN 1 ELSE 0 END)::BIGINT AS new_levels,
       CASE WHEN any_value(nt.n) > 0 THEN sum(CASE WHEN tr = 0 THEN te ELSE 0 END) / any_value(nt.n) ELSE 0.0 END
         AS new_share
FROM lv CROSS JOIN nt GROUP BY 1"""

CREDIT_STABILIZE_LEVELS_SQL = """
WITH long AS (
  SELECT app_id, target IS NOT NULL AS tr, unnest(['org_type', 'education']) AS "column",
         unnest([org_type, education]) AS v FROM applications
), c AS (
  SELECT "column", v, sum(CASE WHEN tr THEN 1 ELSE 0 END) AS ntr, count(*) AS nall
  FROM long WHERE v IS NOT NULL GROUP BY 1, 2
), k AS (
  SELECT "column", v, dense_rank() OVER (PARTITION BY "column" ORDER BY v) AS code FROM c
  WHERE ntr > 1000 AND ntr / nall > 0.2 AND ntr / nall < 0.8
)
SELECT app_id, "column", CAST(coalesce(k.code, 0) AS INTEGER) AS code
FROM long LEFT JOIN k USING ("column", v)"""

CREDIT_RANK_BLEND_SQL = """
WITH s AS (
  SELECT app_id, 1 - ext_score_1 AS s1, 1 - ext_score_2 AS s2, 1 - ext_score_3 AS s3 FROM applications
), r AS (
  SELECT app_id,
    CASE WHEN s1 IS NOT NULL THEN (rank() OVER (ORDER BY s1) + count(*) OVER (PARTITION BY s1) - 1
         + rank() OVER (ORDER BY s1)) / 2.0 / count(s1) OVER () END AS r1,
    CASE WHEN s2 IS NOT NULL THEN (rank() OVER (ORDER BY s2) + count(*) OVER (PARTITION BY s2) - 1
         + rank() OVER (ORDER BY s2)) / 2.0 / count(s2) OVER () END AS r2,
    CASE WHEN s3 IS NOT NULL THEN (rank() OVER (ORDER BY s3) + count(*) OVER (PARTITION BY s3) - 1
         + rank() OVER (ORDER BY s3)) / 2.0 / count(s3) OVER () END AS r3
  FROM s
)
SELECT app_id,
  CASE WHEN (r1 IS NOT NULL)::INT + (r2 IS NOT NULL)::INT + (r3 IS NOT NULL)::INT > 0 THEN
    (coalesce(r1, 0) + coalesce(r2, 0) + coalesce(r3, 0))
    / ((r1 IS NOT NULL)::INT + (r2 IS NOT NULL)::INT + (r3 IS NOT NULL)::INT) END AS blend,
  CAST((r1 IS NOT NULL)::INT + (r2 IS NOT NULL)::INT + (r3 IS NOT NULL)::INT AS INTEGER) AS n_scores
FROM r"""

CREDIT_BLEND_WEIGHTS_SQL = """
WITH g AS (
  SELECT i / 20.0 AS w1, j / 20.0 AS w2, (20 - i - j) / 20.0 AS w3
  FROM range(0, 21) a(i), range(0, 21) b(j) WHERE i + j <= 20
), t AS (
  SELECT * FROM applications WHERE target IS NOT NULL AND ext_score_1 IS NOT NULL
    AND ext_score_2 IS NOT NULL AND ext_score_3 IS NOT NULL
), l AS (
  SELECT w1, w2, w3, avg(-(target * ln(p) + (1 - target) * ln(1 - p))) AS log_loss FROM (
    SELECT w1, w2, w3, target,
           least(greatest(w1 * (1 - ext_score_1) + w2 * (1 - ext_score_2) + w3 * (1 - ext_score_3), 1e-15),
                 1 - 1e-15) AS p
    FROM g, t) GROUP BY 1, 2, 3
)
SELECT w1, w2, w3, log_loss FROM l ORDER BY log_loss, w1, w2, w3 LIMIT 1"""

CREDIT_CLASS_WEIGHTS_SQL = """
WITH t AS (SELECT * FROM applications WHERE target IS NOT NULL)
SELECT app_id, target, count(*) OVER () / (2.0 * count(*) OVER (PARTITION BY target)) AS weight FROM t"""

CREDIT_QUANTILE_TRIM_SQL = """
WITH b AS (
  SELECT quantile_cont(amt_income, 0.01) AS il, quantile_cont(amt_income, 0.99) AS ih,
         quantile_cont(amt_credit, 0.01) AS cl, quantile_cont(amt_credit, 0.99) AS ch
  FROM applications WHERE target IS NOT NULL
)
SELECT app_id, amt_income, amt_credit FROM applications, b
WHERE amt_income BETWEEN il AND ih AND amt_credit BETWEEN cl AND ch"""

CREDIT_SIGMA_OUTLIERS_SQL = """
WITH g AS (
  SELECT org_type, avg(amt_credit) AS mean, stddev_samp(amt_credit) AS std, count(*) AS n
  FROM applications WHERE amt_credit IS NOT NULL GROUP BY 1
)
SELECT a.app_id, a.org_type, a.amt_credit, g.mean, g.std
FROM applications a JOIN g ON a.org_type IS NOT DISTINCT FROM g.org_type
WHERE g.n >= 2 AND abs(a.amt_credit - g.mean) > 1.96 * g.std"""

CREDIT_FEATURE_PROFILE_SQL = """
WITH long AS (
  SELECT CASE WHEN target IS NULL THEN 'null' ELSE CAST(target AS VARCHAR) END AS grp,
         unnest(['amt_income','amt_credit','amt_annuity','amt_goods_price','days_birth','days_employed',
                 'ext_score_1','ext_score_2','ext_score_3']) AS "column",
         unnest([amt_income, amt_credit, amt_annuity, amt_goods_price, CAST(days_birth AS DOUBLE),
                 CAST(days_employed AS DOUBLE), ext_score_1, ext_score_2, ext_score_3]) AS v
  FROM applications
)
SELECT "column", grp, count(*) AS n, count(*) - count(v) AS nulls, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY 1, 2"""

SCORE_EVALUATION_COUNTS_SQL = """
WITH t AS (SELECT 1 - ext_score_2 AS s, target AS y FROM applications
           WHERE target IS NOT NULL AND ext_score_2 IS NOT NULL),
tot AS (SELECT count(*) AS n, sum(y) AS P, sum(1 - y) AS N FROM t),
th AS (SELECT DISTINCT s AS thr FROM t),
c AS (
  SELECT thr, sum(CASE WHEN s >= thr AND y = 1 THEN 1 ELSE 0 END) AS tp,
              sum(CASE WHEN s >= thr AND y = 0 THEN 1 ELSE 0 END) AS fp
  FROM th, t GROUP BY 1
), f AS (SELECT thr, tp, fp, 2.0 * tp / (2 * tp + fp + (SELECT P FROM tot) - tp) AS f1 FROM c)
SELECT (SELECT n FROM tot) AS n, thr AS best_threshold, tp::BIGINT AS tp, fp::BIGINT AS fp
FROM f ORDER BY f1 DESC, thr DESC LIMIT 1"""
