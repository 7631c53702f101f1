WITH balls AS (
    SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id, ball_ts) *
    FROM ball_by_ball
    WHERE match_id IN (SELECT match_id FROM match_info) AND innings_no IN (1, 2) AND over_id BETWEEN 1 AND 20
        AND runs_scored IS NOT NULL AND extra_runs IS NOT NULL AND wides IS NOT NULL AND noballs IS NOT NULL
    ORDER BY feed_ts DESC, COLUMNS(*) DESC NULLS LAST
),
batters AS (
    SELECT match_id, innings_no, striker AS batter FROM balls UNION SELECT match_id, innings_no, non_striker FROM balls
),
outs AS (
    SELECT DISTINCT ON (match_id, innings_no, player_out) match_id, innings_no, player_out AS batter,
        lower(trim(out_type)) AS how_out, CASE WHEN bowler_wicket = 1 THEN bowler END AS out_bowler
    FROM balls WHERE player_out IS NOT NULL ORDER BY ball_ts DESC, over_id DESC, ball_id DESC
),
faced AS (
    SELECT match_id, innings_no, striker AS batter, sum(runs_scored)::BIGINT AS runs, count(*) FILTER (wides = 0 AND noballs = 0) AS balls_faced,
        count(*) FILTER (runs_scored = 4) AS fours, count(*) FILTER (runs_scored = 6) AS sixes
    FROM balls GROUP BY ALL
)
SELECT match_id, innings_no, batter, coalesce(runs, 0) AS runs, coalesce(balls_faced, 0) AS balls_faced,
    coalesce(fours, 0) AS fours, coalesce(sixes, 0) AS sixes, how_out, out_bowler
FROM batters LEFT JOIN faced USING (match_id, innings_no, batter) LEFT JOIN outs USING (match_id, innings_no, batter)
WHERE batter IS NOT NULL
