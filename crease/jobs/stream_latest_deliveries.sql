-- stream_latest_deliveries: final table after the whole feed, in DuckDB SQL over the raw tables.
-- Ties on feed_ts fall to the remaining columns in table order, greatest first.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY match_id, innings_no, over_id, ball_id, ball_ts
    ORDER BY feed_ts DESC, team_batting DESC NULLS LAST, team_bowling DESC NULLS LAST, striker_batting_position DESC NULLS LAST, extra_type DESC NULLS LAST, runs_scored DESC NULLS LAST, extra_runs DESC NULLS LAST, wides DESC NULLS LAST, legbyes DESC NULLS LAST, byes DESC NULLS LAST, noballs DESC NULLS LAST, penalty DESC NULLS LAST, bowler_extras DESC NULLS LAST, out_type DESC NULLS LAST, caught DESC NULLS LAST, bowled DESC NULLS LAST, run_out DESC NULLS LAST, lbw DESC NULLS LAST, stumped DESC NULLS LAST, caught_and_bowled DESC NULLS LAST, hit_wicket DESC NULLS LAST, retired_hurt DESC NULLS LAST, obstructingfeild DESC NULLS LAST, bowler_wicket DESC NULLS LAST, match_date DESC NULLS LAST, season DESC NULLS LAST, striker DESC NULLS LAST, non_striker DESC NULLS LAST, bowler DESC NULLS LAST, player_out DESC NULLS LAST, fielders DESC NULLS LAST) AS rn
  FROM ball_by_ball)
WHERE rn = 1
