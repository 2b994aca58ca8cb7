SELECT 'start_date' AS column_name, text_start_date AS raw_value, date_start AS parsed_date,
  count(*) AS row_count
FROM raw_cells
GROUP BY 2, 3
UNION ALL
SELECT 'end_date', text_end_date, date_end, count(*) FROM raw_cells GROUP BY 2, 3
