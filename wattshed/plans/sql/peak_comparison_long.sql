-- uses: summer_peaks
SELECT area_id,
       unnest(['peak', 'offpeak', 'peak', 'offpeak']) AS load_class,
       unnest(['solar', 'solar', 'wind', 'wind']) AS source,
       unnest([solar_mw_peak, solar_mw_offpeak, wind_mw_peak, wind_mw_offpeak]) AS mean_mw
FROM summer_peaks
