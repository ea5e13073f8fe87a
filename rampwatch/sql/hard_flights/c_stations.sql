-- How many hard flights each station has to go through; those without a station are left out.
CREATE OR REPLACE TEMPORARY VIEW hard_at_stations AS
SELECT * FROM hard WHERE scheduled_departure_station_code IS NOT NULL;

SELECT scheduled_departure_station_code, 'hard; review' AS note, count(*) AS flights
FROM hard_at_stations
GROUP BY scheduled_departure_station_code;
