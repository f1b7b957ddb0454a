"""Reference SQL (DuckDB dialect) for customer features, used by the tests."""


def _statistics(x: str, prefix: str) -> str:
    power = lambda k: f"avg(power({x} - {x}_mean, {k}))"
    return f"""avg({x}) AS {prefix}mean, stddev_samp({x}) AS {prefix}std, min({x}) AS {prefix}min, max({x}) AS {prefix}max,
  sum({x}) AS {prefix}sum, quantile_cont({x}, 0.5) AS {prefix}median, quantile_cont({x}, 0.25) AS {prefix}q1,
  quantile_cont({x}, 0.75) AS {prefix}q3, {power(3)} / power({power(2)}, 1.5) AS {prefix}skewness,
  {power(4)} / power({power(2)}, 2) - 3 AS {prefix}kurtosis"""


CUSTOMER_MONTH_STATISTICS_SQL = f"""WITH span AS (
  SELECT date_diff('month', min(o_orderdate), max(o_orderdate)) + 1 AS months FROM orders
), totals AS (
  SELECT o_custkey, date_trunc('month', o_orderdate) AS month, sum(o_totalprice) AS t FROM orders
  WHERE o_totalprice IS NOT NULL AND NOT isnan(o_totalprice) AND o_orderdate IS NOT NULL GROUP BY 1, 2 HAVING sum(o_totalprice) <> 0
), logs AS (SELECT o_custkey, t, CASE WHEN t > -1 THEN ln(1 + t) END AS l FROM totals
), centred AS (
  SELECT *, avg(t) OVER (PARTITION BY o_custkey) AS t_mean, avg(l) OVER (PARTITION BY o_custkey) AS l_mean FROM logs
  QUALIFY min(t) OVER (PARTITION BY o_custkey) < max(t) OVER (PARTITION BY o_custkey)
), found AS (
  SELECT o_custkey AS c_custkey, count(*) AS n, count(*) / any_value(months) AS share, {_statistics("t", "")},
  {_statistics("l", "log_")} FROM centred, span GROUP BY 1
)
SELECT c_custkey, coalesce(COLUMNS(f.* EXCLUDE (c_custkey)), -999999) FROM customer LEFT JOIN found f USING (c_custkey)"""
