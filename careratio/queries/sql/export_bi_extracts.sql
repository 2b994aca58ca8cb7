SELECT 'hospital_kpis' AS extract_name,
  (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM hospital_kpis)) AS header,
  count(*) AS row_count, coalesce(sum(penalty_cost), 0) AS penalty_total,
  coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM (SELECT penalty_cost, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM hospital_kpis)
UNION ALL
SELECT 'hospital_recommendations' AS extract_name,
  (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM hospital_recommendations)) AS header,
  count(*) AS row_count, coalesce(sum(penalty_cost), 0) AS penalty_total,
  coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM (SELECT penalty_cost, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM hospital_recommendations)
UNION ALL
SELECT 'national_summary' AS extract_name,
  (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM national_summary)) AS header,
  count(*) AS row_count, coalesce(sum(total_penalty_usd), 0) AS penalty_total,
  coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM (SELECT total_penalty_usd, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM national_summary)
UNION ALL
SELECT 'state_scorecard' AS extract_name,
  (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM state_scorecard)) AS header,
  count(*) AS row_count, coalesce(sum(total_penalty_usd), 0) AS penalty_total,
  coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM (SELECT total_penalty_usd, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM state_scorecard)
