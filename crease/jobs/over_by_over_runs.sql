-- over_by_over_runs: expected result, in DuckDB SQL over the raw tables.
SELECT match_id, innings_no, over_id, over_runs,
  CAST(SUM(over_runs) OVER (PARTITION BY match_id, innings_no ORDER BY over_id) AS BIGINT) AS cumulative_runs
FROM (SELECT match_id, innings_no, over_id, CAST(SUM(runs_scored) AS BIGINT) AS over_runs
      FROM (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0) GROUP BY match_id, innings_no, over_id)
