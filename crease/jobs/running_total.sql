-- running_total: expected result, in DuckDB SQL over the raw tables.
SELECT match_id, innings_no, over_id, ball_id, ball_ts, runs_scored,
  CAST(SUM(runs_scored) OVER (PARTITION BY match_id, innings_no ORDER BY over_id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total_runs
FROM (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0)
