SELECT archive_id, area_id, variable, g.times, g.latitudes, g.longitudes, g.samples
FROM (SELECT archive_id, area_id, unnest(grids) AS g, generate_subscripts(grids, 1) AS place
      FROM (SELECT DISTINCT ON (archive_id) * FROM grid_archives))
JOIN (VALUES ('u10', 'u10'), ('10m_u_component_of_wind', 'u10'),
             ('v10', 'v10'), ('10m_v_component_of_wind', 'v10'),
             ('ssrd', 'ssrd'), ('surface_solar_radiation_downwards', 'ssrd')) names(name, variable)
  ON name = g.var_name
WHERE list_unique(g.times) = len(g.times)
  AND list_unique(g.latitudes) = len(g.latitudes)
  AND list_unique(g.longitudes) = len(g.longitudes)
  AND len(g.samples) = len(g.times) * len(g.latitudes) * len(g.longitudes)
  AND len(g.samples) > 0
QUALIFY row_number() OVER (PARTITION BY archive_id, variable
                           ORDER BY name <> variable, g.file_path NULLS LAST, place) = 1
