-- team_innings_scores: expected result, in DuckDB SQL over the raw tables.
SELECT match_id, innings_no, team_batting,
  CAST(coalesce(SUM(runs_scored), 0) + coalesce(SUM(extra_runs), 0) AS BIGINT) AS runs,
  COUNT(player_out) AS wickets,
  CAST(SUM(CASE WHEN wides = 0 AND noballs = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls
FROM ball_by_ball
GROUP BY match_id, innings_no, team_batting
