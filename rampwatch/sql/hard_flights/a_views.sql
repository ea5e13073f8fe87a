-- The flights that the rules call difficult; the other scripts build on this view.
CREATE OR REPLACE TEMPORARY VIEW hard AS
SELECT * FROM flight_features WHERE difficulty_actual_flag = 1;
