-- How each day went. A flight without a known delay counts as not late.
SELECT
    scheduled_departure_date_local AS departure_date,
    avg(departure_delay_minutes) AS avg_departure_delay,
    count_if(departure_delay_minutes > 0) / count(*) AS pct_late_departures,
    avg(difficulty_probability_model) AS avg_difficulty_score,
    avg(total_pax) AS avg_passenger_count
FROM flight_features
GROUP BY scheduled_departure_date_local
ORDER BY departure_date NULLS LAST
