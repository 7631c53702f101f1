-- team_powerplay_scores: expected result, in DuckDB SQL over the raw tables.
SELECT match_id, innings_no, team_batting,
  CAST(coalesce(SUM(runs_scored), 0) + coalesce(SUM(extra_runs), 0) AS BIGINT) AS runs,
  COUNT(player_out) AS wickets
FROM ball_by_ball
WHERE over_id <= 6
GROUP BY match_id, innings_no, team_batting
