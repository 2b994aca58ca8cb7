SELECT rank() OVER (ORDER BY excess_readmission_ratio DESC) AS national_rank,
  facility_id, state, condition_name, excess_ratio, penalty_usd AS penalty_cost_usd
FROM fact_rows
QUALIFY national_rank <= 10
