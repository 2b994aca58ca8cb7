SELECT state_choice, condition_choice, tier_choice, risk_tier, count(*) AS row_count
FROM selected_rows
WHERE risk_tier IS NOT NULL
GROUP BY ALL
