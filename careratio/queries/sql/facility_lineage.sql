WITH RECURSIVE labels AS (
  SELECT DISTINCT id, fiscal_year, text_state, tidy_name
  FROM release_cells
  WHERE id IS NOT NULL AND text_state IS NOT NULL AND tidy_name <> ''
),
ambiguous AS (
  SELECT text_state, tidy_name
  FROM labels
  GROUP BY text_state, tidy_name, fiscal_year
  HAVING count(*) > 1
),
carried AS (
  SELECT DISTINCT id, text_state, tidy_name
  FROM labels
  ANTI JOIN ambiguous USING (text_state, tidy_name)
),
links AS (
  SELECT DISTINCT one.id AS reached, two.id AS onward
  FROM carried AS one
  JOIN carried AS two USING (text_state, tidy_name)
),
reach (facility_id, reached) AS (
  SELECT id, id FROM release_cells WHERE id IS NOT NULL
  UNION
  SELECT facility_id, onward FROM reach JOIN links USING (reached)
)
SELECT facility_id, min(reached) AS lineage_id, count(*) AS lineage_size
FROM reach
GROUP BY facility_id
