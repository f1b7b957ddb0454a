"""DuckDB SQL that states what the jobs of ``credit_scores`` return."""

_SCORES = ["ext_score_1", "ext_score_2", "ext_score_3"]
_NUMERIC = ["amt_income", "amt_credit", "amt_annuity", "amt_goods_price", "days_birth", "days_employed", *_SCORES]
_CATEGORICAL = ["contract_type", "gender", "own_car", "education", "org_type", "weekday_start"]


def _long(columns: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT app_id, target, '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value FROM apps" for c in columns)


CREDIT_SCORE_CURVES_SQL = f"""WITH apps AS (SELECT * FROM applications WHERE target IS NOT NULL),
long AS (SELECT * FROM ({_long(_SCORES)}) WHERE value IS NOT NULL),
totals AS (SELECT "column", count(*) FILTER (WHERE target = 1) AS p, count(*) FILTER (WHERE target <> 1) AS n FROM long GROUP BY 1),
points AS (SELECT DISTINCT "column", value AS threshold,
    count(*) FILTER (WHERE target = 1) OVER (PARTITION BY "column" ORDER BY value) AS tp,
    count(*) FILTER (WHERE target <> 1) OVER (PARTITION BY "column" ORDER BY value) AS fp FROM long),
rates AS (SELECT "column", threshold, tp, fp, tp / nullif(p, 0) AS recall, fp / nullif(n, 0) AS fpr, tp / (tp + fp) AS precision
          FROM points JOIN totals USING ("column"))
SELECT *, recall IS NOT NULL AND fpr IS NOT NULL AND row_number() OVER (
    PARTITION BY "column" ORDER BY fpr * fpr + (1 - recall) * (1 - recall), threshold) = 1 AS nearest_corner FROM rates"""

CREDIT_SCALED_FEATURES_SQL = f"""WITH apps AS (SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM applications),
long AS ({_long(_NUMERIC)}),
figures AS (SELECT "column", avg(value) AS mean, stddev_pop(value) AS std, min(value) AS low, max(value) AS high
            FROM long WHERE target IS NOT NULL GROUP BY 1)
SELECT app_id, "column", (value - mean) / CASE WHEN low = high THEN 1 ELSE std END AS z,
       (value - low) / CASE WHEN low = high THEN 1 ELSE high - low END AS unit
FROM long LEFT JOIN figures USING ("column")"""

CREDIT_CROSS_FITTED_ENCODING_SQL = "WITH rows AS (SELECT *, CASE WHEN target IS NOT NULL THEN ((app_id % 5) + 5) % 5 END AS fold FROM applications)," + \
    " folds AS (SELECT DISTINCT fold FROM rows), pairs AS (SELECT f.fold AS for_fold, r.* FROM folds f JOIN rows r" \
    " ON r.target IS NOT NULL AND r.fold IS DISTINCT FROM f.fold), priors AS (SELECT for_fold, avg(target) AS prior FROM pairs GROUP BY 1), " + \
    ", ".join(f"{c}_levels AS (SELECT for_fold, {c} AS level, count(*) AS n, sum(target) AS s FROM pairs GROUP BY 1, 2)" for c in _CATEGORICAL) + \
    " SELECT app_id, CAST(fold AS INTEGER) AS fold, " + ", ".join(
        f"(coalesce({c}_levels.s, 0) + 10 * prior) / (coalesce({c}_levels.n, 0) + 10) AS {c}_te" for c in _CATEGORICAL) + \
    " FROM rows LEFT JOIN priors ON priors.for_fold IS NOT DISTINCT FROM fold " + " ".join(
        f"LEFT JOIN {c}_levels ON {c}_levels.for_fold IS NOT DISTINCT FROM fold AND {c}_levels.level IS NOT DISTINCT FROM rows.{c}"
        for c in _CATEGORICAL)

_RANKS = [f"""base{i} AS (SELECT DISTINCT {s} AS score, rank() OVER (ORDER BY {s}) + (count(*) OVER (PARTITION BY {s}) - 1) / 2 AS r
    FROM applications WHERE target IS NOT NULL AND {s} IS NOT NULL AND NOT isnan({s})),
scale{i} AS (SELECT score, round_even(CASE WHEN max(r) OVER () > min(r) OVER () THEN (r - min(r) OVER ()) / (max(r) OVER () - min(r) OVER ())
    ELSE 0 END, 2) AS v FROM base{i}),
found{i} AS (SELECT app_id, (SELECT v FROM scale{i} ORDER BY abs(score - {s}), score LIMIT 1) AS v
    FROM applications WHERE {s} IS NOT NULL AND NOT isnan({s}))""" for i, s in enumerate(_SCORES, 1)]

CREDIT_SCORE_RANK_TRANSFER_SQL = f"""WITH {", ".join(_RANKS)}
SELECT app_id, found1.v AS rank_1, found2.v AS rank_2, found3.v AS rank_3 FROM applications
LEFT JOIN found1 USING (app_id) LEFT JOIN found2 USING (app_id) LEFT JOIN found3 USING (app_id)"""
