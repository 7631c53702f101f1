WITH balls AS (
    SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id, ball_ts) *
    FROM ball_by_ball
    ORDER BY feed_ts DESC, COLUMNS(*) DESC NULLS LAST
)
SELECT match_id, innings_no, team_batting,
    sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0))::BIGINT AS runs,
    count(player_out) AS wickets,
    count(*) FILTER (wides = 0 AND noballs = 0) AS legal_balls
FROM balls GROUP BY ALL
