-- fitted_values: expected result, in DuckDB SQL over the raw tables.
SELECT c.model_id, c.hp, c.mpg, f.intercept + f.slope * c.hp AS fitted
FROM car_models c, (SELECT CASE WHEN isnan(regr_intercept(mpg, hp)) THEN NULL ELSE regr_intercept(mpg, hp) END AS intercept,
       CASE WHEN isnan(regr_slope(mpg, hp)) THEN NULL ELSE regr_slope(mpg, hp) END AS slope,
       CAST(regr_count(mpg, hp) AS BIGINT) AS n
FROM car_models) f
WHERE c.hp IS NOT NULL AND c.mpg IS NOT NULL
