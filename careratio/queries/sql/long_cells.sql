-- One row per cell of the raw release, with missing cells null.
SELECT substr(column_name, 6) AS column_name, cell
FROM (SELECT COLUMNS('^text_') FROM raw_cells)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
