-- Citations of up to eighteen decimals are compared exactly.
WITH citing AS (
  SELECT *, nullif(regexp_extract(insight, '(?i)ratio of ([0-9]+\.[0-9]+)', 1), '') AS cited
  FROM commented_rows
),
judged AS (
  SELECT *,
    CASE
      WHEN outcome IS NULL THEN 'absent'
      WHEN outcome = 'failed' THEN 'failed'
      WHEN outcome = 'unlabelled' OR '' IN (insight, recommendation) THEN 'malformed'
      WHEN cited IS NULL THEN 'ok'
      WHEN abs(try_cast(cited AS DECIMAL(37, 19)) - try_cast(excess_ratio::VARCHAR AS DECIMAL(37, 19)))
        <= ('0.' || repeat('0', len(split_part(cited, '.', 2))) || '5')::DECIMAL(37, 19) THEN 'ok'
      ELSE 'misquoted'
    END AS finding
  FROM citing
)
SELECT facility_id, state, condition_name, risk_tier, recommended_action, excess_ratio,
  penalty_usd AS penalty_cost, risk_score, readmission_rate, improvement_rate,
  hospital_rank_in_state, cited::DOUBLE AS cited_ratio, finding,
  CASE WHEN finding <> 'ok' THEN row_number() OVER (PARTITION BY finding = 'ok' ORDER BY place) END
    AS queue_place
FROM judged
