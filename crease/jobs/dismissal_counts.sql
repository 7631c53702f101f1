-- dismissal_counts: expected result, in DuckDB SQL over the raw tables.
SELECT out_type, COUNT(*) AS frequency
FROM (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0)
WHERE out_type IS NOT NULL
GROUP BY out_type
ORDER BY frequency DESC
