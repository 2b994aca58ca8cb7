-- Ties are settled by snapping to a millionth of the last digit before rounding halves to even.
WITH numbers AS (
  SELECT substr(column_name, 8) AS column_name, value
  FROM (SELECT COLUMNS('^number_.*_(ratio|rate)$') FROM raw_cells)
  UNPIVOT (value FOR column_name IN (COLUMNS(*)))
),
described AS (
  SELECT column_name, if(column_name LIKE '%ratio', 1e4, 1e3) AS scale, count(value) AS value_count,
    favg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
  FROM raw_columns
  LEFT JOIN numbers USING (column_name)
  WHERE regexp_matches(column_name, '_(ratio|rate)$')
  GROUP BY column_name
)
SELECT column_name, value_count,
  round_even(round(COLUMNS('^(?:.*_value|q1|q3)$') * scale, 6), 0) / scale AS "\0"
FROM described
