-- bowler_economy_by_phase: expected result, in DuckDB SQL over the raw tables.
SELECT bowler, phase, legal_balls, runs_conceded,
  CASE WHEN legal_balls = 0 THEN NULL ELSE runs_conceded * 6.0 / legal_balls END AS economy
FROM (
  SELECT bowler,
    CASE WHEN over_id BETWEEN 1 AND 6 THEN 'powerplay' WHEN over_id BETWEEN 7 AND 15 THEN 'middle'
         WHEN over_id BETWEEN 16 AND 20 THEN 'death' ELSE 'other' END AS phase,
    CAST(SUM(CASE WHEN wides = 0 AND noballs = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls,
    CAST(SUM(coalesce(runs_scored, 0) + coalesce(bowler_extras, 0)) AS BIGINT) AS runs_conceded
  FROM ball_by_ball
  GROUP BY 1, 2)
