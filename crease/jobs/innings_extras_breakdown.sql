-- innings_extras_breakdown: expected result, in DuckDB SQL over the raw tables.
SELECT match_id, innings_no,
  CAST(coalesce(SUM(wides), 0) AS BIGINT) AS wides, CAST(coalesce(SUM(noballs), 0) AS BIGINT) AS noballs,
  CAST(coalesce(SUM(legbyes), 0) AS BIGINT) AS legbyes, CAST(coalesce(SUM(byes), 0) AS BIGINT) AS byes,
  CAST(coalesce(SUM(penalty), 0) AS BIGINT) AS penalty, CAST(SUM(extra_runs) AS BIGINT) AS extra_runs
FROM ball_by_ball
GROUP BY match_id, innings_no
