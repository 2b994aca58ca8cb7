WITH penalised AS (
  SELECT *, fiscal_year - 1 IS DISTINCT FROM
    lag(fiscal_year) OVER (PARTITION BY facility_id, measure_name ORDER BY fiscal_year) AS opens
  FROM yearly_ratios
  WHERE ratio > 1
),
numbered AS (
  SELECT *,
    sum(opens::INT) OVER (PARTITION BY facility_id, measure_name ORDER BY fiscal_year) AS streak
  FROM penalised
)
SELECT facility_id, measure_name, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year,
  count(*) AS year_count, max(ratio) AS worst_ratio, last_year = 2026 AS is_current
FROM numbered
GROUP BY facility_id, measure_name, streak
HAVING count(*) >= 3
