-- uses: chosen_grids
SELECT *, sqrt(u10 * u10 + v10 * v10) AS wind_speed
FROM (SELECT archive_id, area_id,
             times[i // (len(latitudes) * len(longitudes)) + 1] AS valid_time,
             latitudes[i // len(longitudes) % len(latitudes) + 1] AS latitude,
             longitudes[i % len(longitudes) + 1] AS longitude,
             max(value) FILTER (variable = 'u10' AND isfinite(value)) AS u10,
             max(value) FILTER (variable = 'v10' AND isfinite(value)) AS v10,
             max(value) FILTER (variable = 'ssrd' AND isfinite(value)) AS ssrd
      FROM (SELECT * EXCLUDE (samples), unnest(samples) AS value, unnest(range(len(samples))) AS i
            FROM chosen_grids)
      GROUP BY ALL)
