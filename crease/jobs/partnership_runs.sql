WITH balls AS (
    SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id, ball_ts) *
    FROM ball_by_ball
    ORDER BY feed_ts DESC, COLUMNS(*) DESC NULLS LAST
),
pairs AS (
    SELECT match_id, innings_no, least(striker, non_striker) AS batter_a, greatest(striker, non_striker) AS batter_b,
        min((ball_ts, over_id, ball_id)) AS first_ball,
        sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0))::BIGINT AS runs,
        count(*) FILTER (wides = 0 AND noballs = 0) AS legal_balls
    FROM balls GROUP BY ALL
)
SELECT match_id, innings_no, batter_a, batter_b,
    row_number() OVER (PARTITION BY match_id, innings_no ORDER BY first_ball)::INT AS partnership_no, runs, legal_balls
FROM pairs
