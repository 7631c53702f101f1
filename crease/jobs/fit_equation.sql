-- fit_equation: expected result, in DuckDB SQL over the raw tables.
SELECT intercept, slope,
  'y = ' || regexp_replace(regexp_replace(printf('%.2f', round_even(intercept, 2) + 0.0), '0+$', ''), '\.$', '') || ' + ' || regexp_replace(regexp_replace(printf('%.2f', round_even(slope, 2) + 0.0), '0+$', ''), '\.$', '') || ' x' AS equation
FROM (SELECT CASE WHEN isnan(regr_intercept(mpg, hp)) THEN NULL ELSE regr_intercept(mpg, hp) END AS intercept,
       CASE WHEN isnan(regr_slope(mpg, hp)) THEN NULL ELSE regr_slope(mpg, hp) END AS slope,
       CAST(regr_count(mpg, hp) AS BIGINT) AS n
FROM car_models)
