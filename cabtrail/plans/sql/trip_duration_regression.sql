-- needs: occupied
SELECT CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2,
       n
FROM (SELECT count(*) AS n, avg(distance_km) AS mx, avg(duration_h) AS my,
             var_pop(distance_km) AS sxx, var_pop(duration_h) AS syy, covar_pop(distance_km, duration_h) AS sxy
      FROM occupied WHERE duration_h > 0 AND NOT too_fast)
