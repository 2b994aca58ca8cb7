-- Each dashboard request once, with All labels for absent choices.
SELECT DISTINCT request_id, id AS opened_id, insight_condition,
  coalesce(state_choice, 'All States') AS state_choice,
  coalesce(condition_choice, 'All Conditions') AS condition_choice,
  coalesce(tier_choice, 'All Tiers') AS tier_choice
FROM request_cells
