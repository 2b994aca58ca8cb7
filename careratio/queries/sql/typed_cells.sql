-- Every row with the meaning of its cells beside them, as text_*, number_* and date_* columns.
WITH padded AS (
  SELECT * FROM source_table
  UNION ALL BY NAME
  SELECT * FROM readmissions_raw WHERE false
),
blanked AS (
  SELECT *,
    CASE WHEN COLUMNS(*)::VARCHAR NOT IN (
      '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
      '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN COLUMNS(*) END AS "text_\0",
    regexp_extract(
      COLUMNS('^(?:facility_id|number_of_.*|.*_ratio|.*_rate)$'),
      '^[ \t]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$', 1
    ) AS "digits_\0"
  FROM padded
),
parsed AS (
  SELECT *,
    CASE WHEN isfinite(try_cast(COLUMNS('^digits_(.*)') AS DOUBLE))
      THEN try_cast(COLUMNS('^digits_(.*)') AS DOUBLE) END AS "number_\1",
    try_cast(COLUMNS('^digits_(.*)') AS DECIMAL(38, 12)) AS "decimal_\1",
    CASE WHEN regexp_full_match(COLUMNS('^(start|end)_date$'), '\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d')
      THEN try_strptime(COLUMNS('^(start|end)_date$'), ['%m/%d/%Y', '%Y-%m-%d'])::DATE
    END AS "date_\1",
    regexp_replace(text_facility_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS bare
  FROM blanked
)
SELECT *,
  CASE WHEN decimal_facility_id = trunc(decimal_facility_id)
    THEN try_cast(decimal_facility_id AS BIGINT) END AS id,
  number_excess_readmission_ratio AS ratio,
  CASE WHEN bare = '' THEN '' ELSE array_to_string(
    [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(bare, '\p{L}+|\P{L}+')], ''
  ) END AS tidy_name
FROM parsed
