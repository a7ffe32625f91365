WITH {{day_pairs}}
SELECT location_id, next_day AS forecast_date, mean AS previous_mean, next_mean AS actual_mean
FROM day_pairs
