-- dedupe_deliveries: expected result, in DuckDB SQL over the raw tables.
SELECT DISTINCT * FROM ball_by_ball
