"""Reference SQL (DuckDB dialect) stating what the retail queries return.

Each constant is one query over the raw tables registered as views under
their own names; the test-suite runs them next to the Spark jobs.
"""

# Clean receipt lines: parsed amount, copies removed, latest booking per line.
CLEAN_LINES_CTE = r"""
clean_src AS (
  SELECT DISTINCT * FROM receipt_lines
), clean_parsed AS (
  SELECT *, regexp_replace(sales, '^\s+|\s+$', '', 'g') AS t FROM clean_src
), clean_good AS (
  SELECT txn_id, line_no, store_id, day, article_id, qty,
         CAST(replace(replace(t, '.', ''), ',', '.') AS DOUBLE) AS amount, booked_at
  FROM clean_parsed
  WHERE sales IS NOT NULL AND t <> ''
    AND regexp_full_match(t, '-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?')
), clean AS (
  SELECT txn_id, line_no, store_id, day, article_id, qty, amount, booked_at FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id, line_no
                                 ORDER BY booked_at DESC, amount DESC) AS rn
    FROM clean_good) WHERE rn = 1
)"""

RECEIPT_LINES_CLEAN_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean"

RECEIPT_VALUES_CTE = CLEAN_LINES_CTE + r""", receipts AS (
  SELECT txn_id, store_id, day, CAST(sum(CAST(amount AS DECIMAL(24,6))) AS DOUBLE) AS value
  FROM clean GROUP BY txn_id, store_id, day
)"""

STORE_PERIOD_KPIS_SQL = f"""WITH {RECEIPT_VALUES_CTE}
SELECT store_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS receipts,
       CAST(sum(CAST(value AS DECIMAL(24,6))) AS DOUBLE) AS sales,
       CAST(sum(CAST(value AS DECIMAL(24,6))) AS DOUBLE) / count(*) AS mean_receipt,
       count(DISTINCT day) AS trading_days,
       count(*) / count(DISTINCT day) AS receipts_per_day,
       CAST(sum(CAST(value AS DECIMAL(24,6))) AS DOUBLE) / count(DISTINCT day) AS sales_per_day
FROM receipts GROUP BY 1, 2"""

ARTICLE_PARETO_SHARE_SQL = f"""WITH {CLEAN_LINES_CTE},
per_article AS (
  SELECT l.article_id, coalesce(regexp_replace(a.grp, '^\\s+|\\s+$', '', 'g'), 'unknown') AS grp,
         sum(CAST(l.amount AS DECIMAL(24,6))) AS sales
  FROM clean l JOIN articles a USING (article_id) GROUP BY 1, 2
), ranked AS (
  SELECT grp, article_id, sales,
         row_number() OVER (PARTITION BY grp ORDER BY sales DESC, article_id) AS rank,
         sum(sales) OVER (PARTITION BY grp ORDER BY sales DESC, article_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         sum(sales) OVER (PARTITION BY grp) AS total
  FROM per_article
)
SELECT grp, article_id, CAST(sales AS DOUBLE) AS sales, CAST(rank AS INTEGER) AS rank,
       CAST(run AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share
FROM ranked WHERE total > 0 AND CAST(run - sales AS DOUBLE) / CAST(total AS DOUBLE) < 0.8"""

RECEIPT_OUTLIERS_IQR_SQL = f"""WITH {RECEIPT_VALUES_CTE},
f AS (
  SELECT store_id, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM receipts GROUP BY 1
)
SELECT r.txn_id, r.store_id, r.value, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high,
       CASE WHEN r.value < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM receipts r JOIN f USING (store_id)
WHERE r.value < q1 - 1.5 * (q3 - q1) OR r.value > q3 + 1.5 * (q3 - q1)"""

STORE_TOP_ARTICLES_SQL = f"""WITH {CLEAN_LINES_CTE},
q AS (SELECT store_id, article_id, sum(qty)::BIGINT AS qty FROM clean GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY store_id ORDER BY qty DESC) AS INTEGER) AS rank FROM q)
SELECT store_id, article_id, qty, rank FROM r WHERE rank <= 10"""

ARTICLE_CATALOG_CLEAN_SQL = r"""
WITH t AS (
  SELECT *, regexp_replace(grp, '^\s+|\s+$', '', 'g') AS g FROM articles
), spell AS (
  SELECT lower(g) AS k, g, count(*) AS n FROM t WHERE g IS NOT NULL GROUP BY 1, 2
), best AS (
  SELECT k, g AS grp_clean FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, g) AS rn FROM spell) WHERE rn = 1
)
SELECT article_id,
       lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name_clean,
       best.grp_clean, subgrp
FROM t LEFT JOIN best ON lower(t.g) = best.k"""

ARTICLE_COPURCHASE_DEGREES_SQL = f"""WITH {CLEAN_LINES_CTE},
b AS (SELECT DISTINCT txn_id, article_id FROM clean),
e AS (SELECT DISTINCT x.article_id AS a, y.article_id AS b FROM b x JOIN b y
      ON x.txn_id = y.txn_id AND x.article_id <> y.article_id),
d AS (SELECT a AS article_id, count(*) AS degree FROM e GROUP BY 1),
r AS (SELECT article_id, count(*) AS receipts FROM b GROUP BY 1)
SELECT article_id, degree, receipts, degree % 2 = 1 AS odd FROM d JOIN r USING (article_id)"""

LATEST_STORE_DAYS_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, day ORDER BY loaded_at DESC, sales DESC) AS rn,
           count(*) OVER (PARTITION BY store_id, day) AS versions
    FROM store_days) WHERE rn = 1
)"""

STORE_DAYS_UPSERT_SQL = f"""WITH {LATEST_STORE_DAYS_CTE}
SELECT store_id, day, sales, customers, open, loaded_at, versions FROM cur"""

STORE_DAY_FEATURES_SQL = f"""WITH {LATEST_STORE_DAYS_CTE},
f AS (
  SELECT store_id, day, sales, open, promo,
         CASE WHEN regexp_replace(state_holiday, '^\\s+|\\s+$', '', 'g') <> '0' THEN day END AS hday
  FROM cur
), w AS (
  SELECT store_id, day, sales, open, promo,
    CAST(day - last_value(hday IGNORE NULLS) OVER (PARTITION BY store_id ORDER BY day
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS days_since_holiday,
    CAST(first_value(hday IGNORE NULLS) OVER (PARTITION BY store_id ORDER BY day
         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) - day AS INTEGER) AS days_until_holiday,
    CAST(sum(CAST(promo AS INTEGER)) OVER (PARTITION BY store_id ORDER BY day
         ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS INTEGER) AS promo_last7,
    CAST(sum(CAST(promo AS INTEGER)) OVER (PARTITION BY store_id ORDER BY day
         ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS INTEGER) AS promo_next7
  FROM f
)
SELECT w.store_id, day, sales, open, promo, s.store_type, days_since_holiday, days_until_holiday,
       promo_last7, promo_next7,
       CASE WHEN s.competition_open_year IS NOT NULL AND s.competition_open_month IS NOT NULL
            THEN CAST(greatest(12 * (year(day) - s.competition_open_year)
                               + (month(day) - s.competition_open_month), 0) AS INTEGER) END AS competition_months
FROM w LEFT JOIN stores s USING (store_id)"""

STORE_WEEKLY_SALES_SQL = f"""WITH {LATEST_STORE_DAYS_CTE},
wk AS (
  SELECT store_id, CAST(date_trunc('week', day) AS DATE) + 6 AS week_end,
         CAST(sum(CAST(sales AS DECIMAL(24,6))) AS DOUBLE) AS sales, count(*) AS days
  FROM cur GROUP BY 1, 2
), spine AS (
  SELECT store_id, CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
  FROM wk GROUP BY 1
)
SELECT store_id, week_end, coalesce(sales, 0.0) AS sales, coalesce(days, 0) AS days
FROM spine LEFT JOIN wk USING (store_id, week_end)"""

STORE_ROLLING_SALES_SQL = f"""WITH {LATEST_STORE_DAYS_CTE}
SELECT store_id, day, sales,
  CASE WHEN count(*) OVER w7 = 7 THEN avg(sales) OVER w7 END AS mean7,
  CASE WHEN count(*) OVER w7 = 7 THEN stddev_samp(sales) OVER w7 END AS std7,
  lag(sales, 7) OVER w AS lag7,
  sales - lag(sales, 7) OVER w AS diff7
FROM cur
WINDOW w AS (PARTITION BY store_id ORDER BY day),
       w7 AS (PARTITION BY store_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

STORE_TYPE_CROSSTAB_SQL = """
WITH s AS (SELECT coalesce(store_type, 'null') AS t, coalesce(assortment, 'null') AS a FROM stores)
SELECT t AS store_type, a AS assortment, count(*) AS n FROM s GROUP BY 1, 2
UNION ALL SELECT t, 'All', count(*) FROM s GROUP BY 1
UNION ALL SELECT 'All', a, count(*) FROM s GROUP BY 2
UNION ALL SELECT 'All', 'All', count(*) FROM s"""

STORE_MONTHLY_PIVOT_SQL = f"""WITH {LATEST_STORE_DAYS_CTE},
m AS (SELECT store_id, CAST(date_trunc('month', day) AS DATE) AS month,
             CAST(sum(CAST(sales AS DECIMAL(24,6))) AS DOUBLE) AS sales FROM cur GROUP BY 1, 2),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
st AS (SELECT DISTINCT store_id FROM m)
SELECT st.store_id, months.month, coalesce(m.sales, 0.0) AS sales
FROM st CROSS JOIN months LEFT JOIN m ON m.store_id = st.store_id AND m.month = months.month"""

RETAIL_DATE_DIMENSION_SQL = """
WITH d AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM store_days
)
SELECT day, CAST(year(day) AS INTEGER) AS year, CAST(quarter(day) AS INTEGER) AS quarter,
       CAST(month(day) AS INTEGER) AS month, CAST(dayofmonth(day) AS INTEGER) AS day_of_month,
       CAST(dayofyear(day) AS INTEGER) AS day_of_year, CAST(weekofyear(day) AS INTEGER) AS iso_week,
       CAST(isodow(day) AS INTEGER) AS iso_dow, CAST(isodow(day) - 1 AS INTEGER) AS weekday0,
       isodow(day) >= 6 AS is_weekend, monthname(day) AS month_name,
       CAST(date_trunc('month', day) AS DATE) AS month_start, last_day(day) AS month_end,
       CAST(date_trunc('week', day) AS DATE) AS week_start
FROM d"""

STORE_NAIVE_BACKTEST_SQL = f"""WITH {LATEST_STORE_DAYS_CTE},
span AS (SELECT min(day) AS first, max(day) AS last FROM cur),
o AS (SELECT store_id, day, sales FROM cur WHERE open),
a AS (
  SELECT o.store_id, o.day AS target, o.sales AS actual, h.horizon, o.day - CAST(h.horizon AS INTEGER) AS cutoff
  FROM o, (SELECT unnest(range(1, 8)) AS horizon) h
), k AS (
  SELECT a.* FROM a, span
  WHERE (span.last - a.cutoff) % 28 = 0 AND a.cutoff - span.first >= 56 AND a.cutoff <= span.last
), p AS (
  SELECT k.cutoff, k.horizon, k.actual, o.sales AS forecast
  FROM k JOIN o ON o.store_id = k.store_id AND o.day = k.target - 7
)
SELECT cutoff, CAST(horizon AS INTEGER) AS horizon, count(*) AS n,
       sqrt(avg((actual - forecast) ^ 2)) AS rmse, avg(abs(actual - forecast)) AS mae,
       avg(CASE WHEN actual <> 0 THEN abs((actual - forecast) / actual) END) AS mape,
       sqrt(avg(CASE WHEN actual <> 0 THEN ((actual - forecast) / actual) ^ 2 END)) AS rmspe
FROM p GROUP BY 1, 2"""

GOOD_SESSIONS_CTE = r"""
good AS (
  SELECT session_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS l FROM view_sessions
  WHERE regexp_full_match(regexp_replace(line, '^\s+|\s+$', '', 'g'),
                          '[0-9]{1,18}(,[0-9]{1,18})*;([0-9]{1,18}(,[0-9]{1,18})*)?')
), parsed AS (
  SELECT session_id,
         CAST(string_split(split_part(l, ';', 1), ',') AS BIGINT[]) AS viewed,
         CASE WHEN split_part(l, ';', 2) = '' THEN CAST([] AS BIGINT[])
              ELSE CAST(string_split(split_part(l, ';', 2), ',') AS BIGINT[]) END AS bought
  FROM good
)"""

SESSION_LINES_PARSE_SQL = f"WITH {GOOD_SESSIONS_CTE} SELECT session_id, viewed, bought FROM parsed"

SESSION_VIEWS_CTE = GOOD_SESSIONS_CTE + """, views AS (
  SELECT session_id, unnest(viewed) AS article_id, unnest(range(len(viewed))) AS pos FROM parsed
), view_counts AS (SELECT article_id, count(*) AS cnt FROM views GROUP BY 1),
firsts AS (SELECT session_id, article_id, min(pos) AS first_pos FROM views GROUP BY 1, 2)"""

SESSION_RECOMMEND_POPULAR_SQL = f"""WITH {SESSION_VIEWS_CTE},
r AS (
  SELECT f.session_id, f.article_id,
         row_number() OVER (PARTITION BY f.session_id ORDER BY c.cnt DESC, f.first_pos) AS rank
  FROM firsts f JOIN view_counts c USING (article_id)
)
SELECT session_id, CAST(rank AS INTEGER) AS rank, article_id FROM r WHERE rank <= 5"""

RECOMMENDATION_METRICS_SQL = f"""WITH {SESSION_VIEWS_CTE},
buy_counts AS (SELECT article_id, count(*) AS cnt FROM (SELECT unnest(bought) AS article_id FROM parsed) GROUP BY 1),
buyers AS (SELECT session_id FROM parsed WHERE len(bought) > 0),
truth AS (SELECT DISTINCT session_id, unnest(bought) AS article_id FROM parsed WHERE len(bought) > 0),
nb AS (SELECT session_id, count(*) AS n_bought FROM truth GROUP BY 1),
recs AS (
  SELECT 'views' AS method, f.session_id, f.article_id,
         row_number() OVER (PARTITION BY f.session_id ORDER BY coalesce(c.cnt, 0) DESC, f.first_pos) AS rank
  FROM firsts f JOIN buyers USING (session_id) LEFT JOIN view_counts c USING (article_id)
  UNION ALL
  SELECT 'purchases', f.session_id, f.article_id,
         row_number() OVER (PARTITION BY f.session_id ORDER BY coalesce(c.cnt, 0) DESC, f.first_pos)
  FROM firsts f JOIN buyers USING (session_id) LEFT JOIN buy_counts c USING (article_id)
), ks AS (SELECT unnest([1, 5]) AS k), methods AS (SELECT unnest(['views', 'purchases']) AS method),
per AS (
  SELECT m.method, ks.k, nb.session_id, nb.n_bought,
         (SELECT count(*) FROM recs r JOIN truth t ON t.session_id = r.session_id AND t.article_id = r.article_id
          WHERE r.method = m.method AND r.session_id = nb.session_id AND r.rank <= ks.k) AS hits
  FROM nb, ks, methods m
)
SELECT method, CAST(k AS INTEGER) AS k, count(*) AS sessions, avg(hits / k) AS precision,
       avg(hits / n_bought) AS recall
FROM per GROUP BY 1, 2"""
