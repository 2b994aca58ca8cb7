WITH placed AS (
  SELECT total_penalty AS amount,
    1 + 10 * (row_number() OVER (ORDER BY total_penalty DESC, facility_id) - 1) // count(*) OVER ()
      AS decile
  FROM facility_exposure
)
SELECT decile, count(*) AS facility_count, sum(amount) AS total_penalty,
  sum(amount) / nullif(sum(sum(amount)) OVER (), 0) AS penalty_share,
  sum(sum(amount)) OVER (ORDER BY decile) / nullif(sum(sum(amount)) OVER (), 0) AS cumulative_share
FROM placed
GROUP BY decile
