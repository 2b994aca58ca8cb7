WITH judged AS (
  SELECT *, isfinite(try_cast(cell AS DOUBLE))
    AND regexp_full_match(cell, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*') AS is_number
  FROM long_cells
)
SELECT column_name, row_count, count(cell) AS filled_count,
  count(*) FILTER (is_number) AS number_count,
  count(*) FILTER (is_number AND NOT regexp_matches(cell, '[.eE]')) AS integer_count,
  count(DISTINCT cell) AS distinct_count,
  CASE
    WHEN number_count < filled_count THEN 'text'
    WHEN row_count > 0 AND integer_count = row_count THEN 'integer'
    ELSE 'float'
  END AS inferred_type
FROM raw_columns
LEFT JOIN judged USING (column_name)
GROUP BY column_name, row_count
