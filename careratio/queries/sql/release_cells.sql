-- The archived releases and the current one.
SELECT *, false AS is_current FROM history_cells
UNION ALL BY NAME
SELECT *, 2026 AS fiscal_year, true AS is_current FROM raw_cells
