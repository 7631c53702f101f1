WITH balls AS (
    SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id, ball_ts) *
    FROM ball_by_ball
    ORDER BY feed_ts DESC, COLUMNS(*) DESC NULLS LAST
),
m AS (SELECT DISTINCT ON (match_id) * FROM match_info ORDER BY match_sk DESC),
p AS (SELECT DISTINCT ON (player_id) player_id, lower(regexp_replace(player_name, '[^a-zA-Z0-9 ]', '', 'g')) AS name FROM players ORDER BY player_sk DESC)
SELECT balls.match_id, innings_no, over_id, ball_id, ball_ts, season_year, venue_name, a.team_name AS batting_team, b.team_name AS bowling_team,
    striker, s.name AS batter_name, bowler, w.name AS bowler_name, runs_scored, extra_runs, out_type
FROM balls LEFT JOIN m USING (match_id)
LEFT JOIN teams a ON a.team_id = team_batting LEFT JOIN teams b ON b.team_id = team_bowling
LEFT JOIN p s ON s.player_id = striker LEFT JOIN p w ON w.player_id = bowler
