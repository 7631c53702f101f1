WITH balls AS (
    SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id, ball_ts) *
    FROM ball_by_ball
    ORDER BY feed_ts DESC, COLUMNS(*) DESC NULLS LAST
),
scores AS (
    SELECT match_id, team_name, sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0))::BIGINT AS runs
    FROM balls JOIN teams ON team_id = team_batting GROUP BY ALL
)
SELECT match_sk, m.match_id, match_winner, a.runs AS team1_runs, b.runs AS team2_runs,
    CASE WHEN match_winner IS NULL THEN 'no_result'
        WHEN a.runs IS NULL OR b.runs IS NULL THEN 'no_score'
        WHEN a.runs = b.runs THEN 'level'
        WHEN match_winner = CASE WHEN a.runs > b.runs THEN team1 ELSE team2 END THEN 'agrees'
        ELSE 'differs' END AS verdict
FROM (SELECT DISTINCT * FROM match_info) m
LEFT JOIN scores a ON a.match_id = m.match_id AND a.team_name = team1
LEFT JOIN scores b ON b.match_id = m.match_id AND b.team_name = team2
