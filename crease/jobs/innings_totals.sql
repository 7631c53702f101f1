-- innings_totals: expected result, in DuckDB SQL over the raw tables.
SELECT match_id, innings_no, CAST(SUM(runs_scored) AS BIGINT) AS total_runs, AVG(runs_scored) AS average_runs
FROM (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0)
GROUP BY match_id, innings_no
