-- over_run_trend_by_season: expected result, in DuckDB SQL over the raw tables.
SELECT season,
  CASE WHEN isnan(regr_intercept(runs_scored, over_id)) THEN NULL ELSE regr_intercept(runs_scored, over_id) END AS intercept,
  CASE WHEN isnan(regr_slope(runs_scored, over_id)) THEN NULL ELSE regr_slope(runs_scored, over_id) END AS slope,
  CAST(regr_count(runs_scored, over_id) AS BIGINT) AS n
FROM (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0)
GROUP BY season
