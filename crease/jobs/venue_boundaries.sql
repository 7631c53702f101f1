-- venue_boundaries: expected result, in DuckDB SQL over the raw tables.
SELECT m.venue_name, m.season_year,
  CAST(SUM(CASE WHEN b.runs_scored = 4 THEN 1 ELSE 0 END) AS BIGINT) AS fours,
  CAST(SUM(CASE WHEN b.runs_scored = 6 THEN 1 ELSE 0 END) AS BIGINT) AS sixes,
  COUNT(*) AS legal_balls,
  SUM(CASE WHEN b.runs_scored IN (4, 6) THEN 1 ELSE 0 END) / COUNT(*) AS boundary_share
FROM (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0) b
JOIN match_info m ON b.match_id = m.match_id
GROUP BY m.venue_name, m.season_year
