WITH points AS (
  SELECT condition_name, excess_readmission_ratio AS y, ln(number_of_discharges) AS x
  FROM clean_readmissions
  WHERE condition_name IS NOT NULL AND y BETWEEN 0 AND 5 AND number_of_discharges > 0
)
SELECT condition_name, count(*) AS row_count,
  if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
  if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
  if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM points
GROUP BY condition_name
