-- uses: complementarity_by_season
SELECT area_id, 'mix' AS chart, season,
       list_position(['winter', 'spring', 'summer', 'autumn'], season) AS season_order,
       unnest(['solar', 'wind']) AS source,
       unnest([solar_share_of_renewable, wind_share_of_renewable]) AS chart_value
FROM complementarity_by_season
