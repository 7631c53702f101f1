-- high_impact_by_bowler: expected result, in DuckDB SQL over the raw tables.
SELECT bowler, CAST(SUM(CASE WHEN coalesce(runs_scored + extra_runs > 6 OR bowler_wicket = 1, false) THEN 1 ELSE 0 END) AS BIGINT) AS high_impact_balls,
  COUNT(*) AS balls
FROM (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0)
GROUP BY bowler
