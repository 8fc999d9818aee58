"""DuckDB reference SQL for the queries in :mod:`sensorferry.plans.models`.

Models not covered here have no exact expected output and are tested on accuracy instead.
"""

CALIBRATE_TEMPERATURE_FIELDS = """
WITH fitted AS (
    SELECT number, temp, temperature, regr_slope(temp, temperature) OVER room AS slope,
        regr_intercept(temp, temperature) OVER room AS intercept
    FROM stored_readings
    WHERE isfinite(temp) AND isfinite(temperature)
        AND temp <> 0 AND temperature <> 0 AND temp <> temperature
    WINDOW room AS (PARTITION BY number))
SELECT number, count(*) AS pairs, first(slope) AS slope, first(intercept) AS intercept,
    avg(abs(temp - (intercept + slope * temperature))) AS mean_abs_error,
    avg(abs(temp - temperature)) AS raw_abs_error
FROM fitted GROUP BY number
HAVING count(*) >= 10 AND count(DISTINCT temp) >= 2 AND count(DISTINCT temperature) >= 2
"""
