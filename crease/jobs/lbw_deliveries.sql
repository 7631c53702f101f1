-- lbw_deliveries: expected result, in DuckDB SQL over the raw tables.
SELECT * FROM ball_by_ball WHERE lbw = 1
