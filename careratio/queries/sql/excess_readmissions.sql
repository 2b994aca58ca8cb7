WITH weighed AS (
  SELECT *,
    number_of_discharges * (predicted_readmission_rate - expected_readmission_rate) / 100 AS excess
  FROM clean_readmissions
  WHERE number_of_discharges > 0
    AND predicted_readmission_rate >= 0 AND expected_readmission_rate > 0
)
SELECT state, condition_name, sum(number_of_discharges) AS discharges, sum(excess) AS net_excess,
  sum(greatest(excess, 0)) AS avoidable
FROM weighed
GROUP BY state, condition_name
