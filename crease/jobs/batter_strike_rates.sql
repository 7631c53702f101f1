-- batter_strike_rates: expected result, in DuckDB SQL over the raw tables.
SELECT striker, season, CAST(SUM(runs_scored) AS BIGINT) AS runs, COUNT(*) AS balls,
  CAST(SUM(CASE WHEN runs_scored = 4 THEN 1 ELSE 0 END) AS BIGINT) AS fours,
  CAST(SUM(CASE WHEN runs_scored = 6 THEN 1 ELSE 0 END) AS BIGINT) AS sixes,
  SUM(runs_scored) * 100.0 / COUNT(*) AS strike_rate
FROM ball_by_ball
WHERE wides = 0 AND noballs = 0
GROUP BY striker, season
