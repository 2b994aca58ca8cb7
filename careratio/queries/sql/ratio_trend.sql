WITH compared AS (
  SELECT *, lag(fiscal_year) OVER series AS previous_year, lag(ratio) OVER series AS previous_ratio,
    ratio_units - lag(ratio_units) OVER series AS gap, 100_000_000 AS step,
    avg(ratio) OVER (series RANGE 2 PRECEDING) AS three_year_avg
  FROM yearly_ratios
  WINDOW series AS (PARTITION BY facility_id, measure_name ORDER BY fiscal_year)
)
SELECT facility_id, measure_name, fiscal_year, ratio AS excess_readmission_ratio,
  previous_year, previous_ratio,
  sign(gap) * ((2 * abs(gap) + step) // (2 * step)
    - (2 * abs(gap) % (4 * step) = step)::INT) / 1e4 AS ratio_change,
  three_year_avg
FROM compared
