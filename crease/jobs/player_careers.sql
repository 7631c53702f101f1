WITH balls AS (
    SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id, ball_ts) *
    FROM ball_by_ball
    ORDER BY feed_ts DESC, COLUMNS(*) DESC NULLS LAST
),
named AS (SELECT player_id, arg_max(player_name, player_sk) AS player_name FROM players GROUP BY ALL),
appeared AS (
    SELECT player_id, count(DISTINCT match_id) AS matches, count(DISTINCT match_id) FILTER (is_manofthematch) AS awards FROM player_match GROUP BY ALL
),
batting AS (SELECT striker, sum(runs_scored) AS runs FROM balls GROUP BY ALL),
outs AS (SELECT player_out, count(*) AS dismissals FROM balls GROUP BY ALL),
bowling AS (
    SELECT bowler, count(*) FILTER (bowler_wicket = 1) AS wickets, sum(coalesce(runs_scored, 0) + coalesce(bowler_extras, 0)) AS conceded FROM balls GROUP BY ALL
)
SELECT player_id, lower(regexp_replace(player_name, '[^a-zA-Z0-9 ]', '', 'g')) AS player_name,
    coalesce(matches, 0) AS matches, coalesce(awards, 0) AS awards, coalesce(runs, 0)::BIGINT AS runs,
    coalesce(dismissals, 0) AS dismissals, coalesce(runs, 0) / nullif(dismissals, 0) AS batting_average,
    coalesce(wickets, 0) AS wickets, coalesce(conceded, 0)::BIGINT AS runs_conceded, conceded / nullif(wickets, 0) AS bowling_average
FROM named LEFT JOIN appeared USING (player_id)
LEFT JOIN batting ON striker = player_id LEFT JOIN outs ON player_out = player_id LEFT JOIN bowling ON bowler = player_id
