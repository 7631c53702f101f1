-- powerplay_deliveries: expected result, in DuckDB SQL over the raw tables.
SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0 AND over_id <= 6
