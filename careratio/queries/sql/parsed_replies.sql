-- Each logged reply once, with its status and both texts.
WITH judged AS (
  SELECT DISTINCT reply_id, request_id, replied_at, id, condition_name, reply_text, error_message,
    CASE
      WHEN error_message IS NOT NULL OR reply_text IS NULL THEN 'failed'
      WHEN contains(reply_text, 'Insight:') AND contains(reply_text, 'Recommendation:')
        THEN 'parsed'
      ELSE 'unlabelled'
    END AS status
  FROM reply_cells
),
split AS (
  SELECT *,
    CASE status
      WHEN 'parsed' THEN replace(split_part(reply_text, 'Recommendation:', 1), 'Insight:', '')
      WHEN 'unlabelled' THEN reply_text
    END AS padded_insight,
    CASE status WHEN 'parsed' THEN split_part(reply_text, 'Recommendation:', 2) END
      AS padded_recommendation
  FROM judged
)
SELECT *,
  regexp_replace(COLUMNS('^padded_(.*)'), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
    AS "\1"
FROM split
