-- stream_hourly_feed_activity: final table after the whole feed, in DuckDB SQL over the raw tables.
SELECT match_id, date_trunc('hour', ball_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, COUNT(*) AS deliveries,
  CAST(SUM(runs_scored) AS BIGINT) AS runs
FROM ball_by_ball
GROUP BY match_id, window_start
