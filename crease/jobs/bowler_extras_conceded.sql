-- bowler_extras_conceded: expected result, in DuckDB SQL over the raw tables.
SELECT bowler, season,
  CAST(SUM(CASE WHEN wides > 0 THEN 1 ELSE 0 END) AS BIGINT) AS wide_balls,
  CAST(SUM(CASE WHEN noballs > 0 THEN 1 ELSE 0 END) AS BIGINT) AS no_balls,
  CAST(coalesce(SUM(wides), 0) AS BIGINT) AS wides_runs,
  CAST(coalesce(SUM(noballs), 0) AS BIGINT) AS noballs_runs,
  CAST(coalesce(SUM(bowler_extras), 0) AS BIGINT) AS bowler_extras_runs
FROM ball_by_ball
GROUP BY bowler, season
