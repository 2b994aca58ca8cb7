-- The names of the raw release's columns, each with the table's size.
SELECT column_name, (SELECT count(*) FROM readmissions_raw) AS row_count
FROM (DESCRIBE readmissions_raw)
