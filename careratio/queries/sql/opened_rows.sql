-- Every request with the rows of the facility that it opened which pass its filters.
SELECT *
FROM distinct_requests
JOIN advised_rows ON opened_id = facility_id
WHERE (state_choice = 'All States' OR state_choice = state)
  AND (condition_choice = 'All Conditions' OR condition_choice = condition_name)
  AND (tier_choice = 'All Tiers' OR tier_choice = risk_tier)
