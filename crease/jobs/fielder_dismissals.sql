-- fielder_dismissals: expected result, in DuckDB SQL over the raw tables.
SELECT fielders AS fielder,
  CAST(SUM(CASE WHEN caught = 1 THEN 1 ELSE 0 END) AS BIGINT) AS catches,
  CAST(SUM(CASE WHEN run_out = 1 THEN 1 ELSE 0 END) AS BIGINT) AS run_outs,
  CAST(SUM(CASE WHEN stumped = 1 THEN 1 ELSE 0 END) AS BIGINT) AS stumpings,
  COUNT(*) AS deliveries
FROM ball_by_ball
WHERE fielders IS NOT NULL
GROUP BY fielders
