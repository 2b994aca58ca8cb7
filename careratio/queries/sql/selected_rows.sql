-- Every selection that users made, with each row that it keeps.
SELECT *
FROM (SELECT DISTINCT state_choice, condition_choice, tier_choice FROM distinct_requests)
JOIN advised_rows ON (state_choice = 'All States' OR state_choice = state)
  AND (condition_choice = 'All Conditions' OR condition_choice = condition_name)
  AND (tier_choice = 'All Tiers' OR tier_choice = risk_tier)
