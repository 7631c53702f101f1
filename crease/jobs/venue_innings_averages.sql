-- venue_innings_averages: expected result, in DuckDB SQL over the raw tables.
SELECT venue_name, innings_no, AVG(total) AS average_runs, COUNT(*) AS innings
FROM (SELECT b.match_id, b.innings_no, m.venue_name, SUM(b.runs_scored) AS total
      FROM (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0) b JOIN match_info m ON b.match_id = m.match_id
      GROUP BY b.match_id, b.innings_no, m.venue_name)
GROUP BY venue_name, innings_no
