-- The scored rows with features taken within each release, rounded with halves to even.
WITH placed AS (
  SELECT *, 100_000_000 AS step, ratio_units - 1_000_000_000_000 AS excess,
    greatest(excess, 0) * 564 AS share,
    greatest(count(*) FILTER (penalty_flag) OVER (PARTITION BY is_current, fiscal_year), 1) * 10_000
      AS sharers,
    sum(ratio_units) OVER peers AS total, count(*) OVER peers * step AS size,
    dense_rank() OVER (peers ORDER BY excess_readmission_ratio DESC) AS place,
    state IS NOT NULL AND measure_name IS NOT NULL AS has_peers
  FROM scored_releases
  WINDOW peers AS (PARTITION BY is_current, fiscal_year, state, measure_name)
)
SELECT *,
  sign(excess) * ((2 * abs(excess) + step) // (2 * step)
    - (2 * abs(excess) % (4 * step) = step)::INT) / 1e4 AS deviation_from_national,
  CASE WHEN has_peers THEN sign(total) * ((2 * abs(total) + size) // (2 * size)
    - (2 * abs(total) % (4 * size) = size)::INT) END AS mean_steps,
  mean_steps / 1e4 AS state_avg_ratio,
  CASE WHEN has_peers THEN place END AS hospital_rank_in_state,
  ratio_units - mean_steps * step AS gap,
  sign(gap) * ((2 * abs(gap) + step) // (2 * step)
    - (2 * abs(gap) % (4 * step) = step)::INT) / 1e4 AS deviation_from_state_avg,
  sign(share) * ((2 * abs(share) + sharers) // (2 * sharers)
    - (2 * abs(share) % (4 * sharers) = sharers)::INT) AS penalty_cents,
  penalty_cents / 1e2 AS estimated_penalty_cost,
  ((penalty_cents + 50) // 100)::DOUBLE AS penalty_usd
FROM placed
