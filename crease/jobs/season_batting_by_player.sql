-- season_batting_by_player: expected result, in DuckDB SQL over the raw tables.
SELECT b.striker, m.season_year, CAST(SUM(b.runs_scored) AS BIGINT) AS total_runs, COUNT(*) AS balls_faced
FROM (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0) b
JOIN match_info m ON b.match_id = m.match_id
GROUP BY b.striker, m.season_year
