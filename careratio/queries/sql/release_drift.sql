WITH years AS (
  SELECT fiscal_year, lag(fiscal_year) OVER (ORDER BY fiscal_year) AS previous_year
  FROM (SELECT DISTINCT fiscal_year FROM release_cells)
  QUALIFY previous_year IS NOT NULL
),
numbers AS (
  FROM (SELECT fiscal_year AS year, measure_name AS code, COLUMNS('^number_(number_of_.*|.*_rat.*)') AS "\1"
    FROM release_cells)
  UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (year, code))))
),
steps AS (
  SELECT fiscal_year, measure_name, column_name, previous_year, value,
    count(*) FILTER (year = fiscal_year) AS now, count(*) FILTER (year = previous_year) AS before
  FROM years
  CROSS JOIN measure_codes
  CROSS JOIN (SELECT DISTINCT name AS column_name FROM numbers)
  LEFT JOIN numbers ON code = measure_name AND name = column_name
    AND year BETWEEN previous_year AND fiscal_year
  GROUP BY ALL
),
shares AS (
  SELECT *, if(value IS NULL, 0, now) AS numbers_now, if(value IS NULL, 0, before) AS numbers_before,
    sum(numbers_now) OVER so_far / nullif(sum(numbers_now) OVER whole, 0)
      - sum(numbers_before) OVER so_far / nullif(sum(numbers_before) OVER whole, 0) AS gap
  FROM steps
  WINDOW whole AS (PARTITION BY fiscal_year, measure_name, column_name),
    so_far AS (PARTITION BY fiscal_year, measure_name, column_name ORDER BY value)
)
SELECT fiscal_year, measure_name, column_name, previous_year, sum(now)::BIGINT AS row_count,
  sum(numbers_now) / nullif(sum(now), 0) AS coverage,
  sum(numbers_before) / nullif(sum(before), 0) AS previous_coverage,
  max(abs(gap)) AS distance
FROM shares
GROUP BY ALL
