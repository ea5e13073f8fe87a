-- Each hard flight's passengers as the feature table and as the booking summary have them.
SELECT hard.flight_identifier, hard.total_pax, pnr_features.total_pax
FROM hard
JOIN pnr_features USING (
    company_id,
    flight_number,
    scheduled_departure_date_local,
    scheduled_departure_station_code,
    scheduled_arrival_station_code
);
