-- load_deliveries: expected result, in DuckDB SQL over the raw tables.
SELECT match_id, innings_no, over_id, ball_id, striker, bowler, runs_scored, extra_runs, wides, noballs, out_type,
  CASE lbw WHEN 1 THEN true WHEN 0 THEN false END AS lbw, CASE bowler_wicket WHEN 1 THEN true WHEN 0 THEN false END AS bowler_wicket
FROM ball_by_ball
