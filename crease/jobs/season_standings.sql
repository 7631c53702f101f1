WITH balls AS (
    SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id, ball_ts) *
    FROM ball_by_ball
    ORDER BY feed_ts DESC, COLUMNS(*) DESC NULLS LAST
),
sheets AS (
    SELECT season_year, match_winner, unnest(list_distinct([team1, team2])) AS team FROM (SELECT DISTINCT * FROM match_info)
),
results AS (
    SELECT season_year, team, count(*) AS played, count(*) FILTER (match_winner = team) AS won, count(*) FILTER (match_winner IS NULL) AS no_result
    FROM sheets GROUP BY ALL
),
batting AS (
    SELECT season, team_name, 6 * sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) / nullif(count(*) FILTER (wides = 0 AND noballs = 0), 0) AS rate
    FROM balls JOIN teams ON team_id = team_batting GROUP BY ALL
),
bowling AS (
    SELECT season, team_name, 6 * sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) / nullif(count(*) FILTER (wides = 0 AND noballs = 0), 0) AS rate
    FROM balls JOIN teams ON team_id = team_bowling GROUP BY ALL
)
SELECT r.season_year, r.team, played, won, no_result, 2 * won + no_result AS points, a.rate - b.rate AS net_run_rate,
    row_number() OVER (PARTITION BY r.season_year ORDER BY 2 * won + no_result DESC, a.rate - b.rate DESC NULLS LAST, r.team)::INT AS position
FROM results r
LEFT JOIN batting a ON a.season = r.season_year AND a.team_name = r.team
LEFT JOIN bowling b ON b.season = r.season_year AND b.team_name = r.team
