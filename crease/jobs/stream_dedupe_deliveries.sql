-- stream_dedupe_deliveries: final table after the whole feed, in DuckDB SQL over the raw tables.
SELECT DISTINCT * FROM ball_by_ball
