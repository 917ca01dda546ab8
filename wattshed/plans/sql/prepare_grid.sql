SELECT *, sqrt(u10 * u10 + v10 * v10) AS wind_speed
FROM (SELECT area_id, valid_time, latitude, longitude,
             if(isfinite(u10), u10, NULL) AS u10,
             if(isfinite(v10), v10, NULL) AS v10,
             if(isfinite(ssrd), ssrd, NULL) AS ssrd
      FROM weather_cells
      QUALIFY row_number() OVER (PARTITION BY area_id, valid_time, latitude, longitude
                                 ORDER BY fetched_at DESC, reading_id DESC) = 1)
