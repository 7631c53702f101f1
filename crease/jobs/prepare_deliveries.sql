-- prepare_deliveries: expected result, in DuckDB SQL over the raw tables.
SELECT match_id, over_id, ball_id, innings_no, team_batting, team_bowling, striker_batting_position,
  extra_type, runs_scored, extra_runs, wides, legbyes, byes, noballs, penalty, bowler_extras, out_type,
  caught, bowled, run_out, CASE lbw WHEN 1 THEN true WHEN 0 THEN false END AS lbw, stumped, caught_and_bowled, hit_wicket, retired_hurt, obstructingfeild,
  CASE bowler_wicket WHEN 1 THEN true WHEN 0 THEN false END AS bowler_wicket, match_date, season, striker, non_striker, bowler, player_out, fielders, ball_ts, feed_ts,
  CAST(SUM(runs_scored) OVER (PARTITION BY match_id, innings_no ORDER BY over_id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total_runs,
  coalesce(runs_scored + extra_runs > 6 OR bowler_wicket = 1, false) AS high_impact
FROM (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0)
