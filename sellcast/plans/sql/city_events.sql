WITH
-- use: city_events
done AS (SELECT 1)
SELECT * FROM city_events_clean
