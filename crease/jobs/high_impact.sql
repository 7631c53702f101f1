-- high_impact: expected result, in DuckDB SQL over the raw tables.
SELECT match_id, innings_no, over_id, ball_id, ball_ts, runs_scored, extra_runs, bowler_wicket,
  coalesce(runs_scored + extra_runs > 6 OR bowler_wicket = 1, false) AS high_impact
FROM (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0)
