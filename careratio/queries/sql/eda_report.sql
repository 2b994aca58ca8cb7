WITH counts AS (
  SELECT count(*) AS row_count, count(*) FILTER (ratio > 1) AS above, count(ratio) AS scored,
    1000 * above AS share, nullif(scored, 0) AS size,
    count(*) FILTER (ratio > 1.2) AS high, count(*) FILTER (ratio > 0 AND ratio <= 1) AS low
  FROM raw_cells
)
SELECT 'shape' AS section, 'rows' AS item, row_count::DOUBLE AS value FROM counts
UNION ALL SELECT 'shape', 'columns', 12
UNION ALL SELECT 'distinct', 'facility_name', count(DISTINCT text_facility_name) FROM raw_cells
UNION ALL SELECT 'distinct', 'state', count(DISTINCT text_state) FROM raw_cells
UNION ALL SELECT 'distinct', 'measure_name', count(DISTINCT text_measure_name) FROM raw_cells
UNION ALL SELECT 'ratio', 'above', above FROM counts
UNION ALL SELECT 'ratio', 'at_or_below', scored - above FROM counts
UNION ALL SELECT 'ratio', 'pct_above',
  ((2 * share + size) // (2 * size) - (2 * share % (4 * size) = size)::INT) / 1e1
FROM counts
UNION ALL SELECT 'tier', 'LOW', low FROM counts
UNION ALL SELECT 'tier', 'MEDIUM', above - high FROM counts
UNION ALL SELECT 'tier', 'HIGH', high FROM counts
UNION ALL SELECT 'measure', text_measure_name, count(*)
FROM raw_cells
WHERE text_measure_name IS NOT NULL
GROUP BY text_measure_name
