-- validate_deliveries: expected result, in DuckDB SQL over the raw tables.
SELECT match_id, innings_no, over_id, ball_id, feed_ts, reason FROM (
  SELECT b.*,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM match_info m WHERE m.match_id = b.match_id) THEN 'unknown_match'
      WHEN runs_scored IS NULL OR extra_runs IS NULL OR wides IS NULL OR noballs IS NULL THEN 'missing_value'
      WHEN NOT coalesce(innings_no IN (1, 2), false) OR NOT coalesce(over_id BETWEEN 1 AND 20, false) THEN 'out_of_range'
    END AS reason
  FROM ball_by_ball b)
WHERE reason IS NOT NULL
