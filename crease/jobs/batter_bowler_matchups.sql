WITH balls AS (
    SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id, ball_ts) *
    FROM ball_by_ball
    ORDER BY feed_ts DESC, COLUMNS(*) DESC NULLS LAST
)
SELECT striker, bowler,
    count(*) FILTER (wides = 0 AND noballs = 0) AS balls,
    coalesce(sum(runs_scored), 0)::BIGINT AS runs,
    count(*) FILTER (bowler_wicket = 1 AND player_out = striker) AS dismissals
FROM balls GROUP BY ALL
