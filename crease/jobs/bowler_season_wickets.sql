-- bowler_season_wickets: expected result, in DuckDB SQL over the raw tables.
SELECT bowler, season,
  CAST(SUM(CASE WHEN bowler_wicket = 1 THEN 1 ELSE 0 END) AS BIGINT) AS wickets,
  COUNT(*) AS deliveries,
  CAST(SUM(CASE WHEN wides = 0 AND noballs = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls
FROM ball_by_ball
GROUP BY bowler, season
