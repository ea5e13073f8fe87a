-- Where connecting bags go. Destinations with under five flights say too little to be listed.
SELECT
    scheduled_arrival_station_code,
    count(*) AS flights,
    avg(transfer_ratio) AS avg_transfer_ratio,
    avg(hot_transfer_ratio) AS avg_hot_transfer_ratio,
    avg(load_factor) AS avg_load_factor,
    avg(difficulty_probability_model) AS avg_difficulty_score
FROM flight_features
GROUP BY scheduled_arrival_station_code
HAVING count(*) >= 5
ORDER BY avg_transfer_ratio DESC, scheduled_arrival_station_code NULLS LAST
