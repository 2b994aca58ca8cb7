WITH sides AS (
  SELECT false AS is_after, state, ratio_units FROM scored_releases WHERE is_current
  UNION ALL
  SELECT true, state, ratio_units FROM corrected_rows
),
shared AS (
  SELECT *, ratio_units > 1_200_000_000_000 AS is_high,
    greatest(ratio_units - 1_000_000_000_000, 0) * 564 AS share,
    greatest(count(*) FILTER (share > 0) OVER (PARTITION BY is_after), 1) * 10_000 AS sharers
  FROM sides
),
priced AS (
  SELECT *, sign(share) * ((2 * abs(share) + sharers) // (2 * sharers)
    - (2 * abs(share) % (4 * sharers) = sharers)::INT) AS cents
  FROM shared
)
SELECT state,
  count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
  count(*) FILTER (is_high AND NOT is_after) AS high_before,
  count(*) FILTER (is_high AND is_after) AS high_after,
  sum(if(is_after, 0, cents)) / 1e2 AS penalty_before,
  sum(if(is_after, cents, 0)) / 1e2 AS penalty_after,
  sum(if(is_after, cents, -cents)) / 1e2 AS penalty_change
FROM priced
GROUP BY state
