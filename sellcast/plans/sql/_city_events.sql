city_events_clean AS (
    SELECT DISTINCT substr(trim(calendar_id), 3) AS municipality_code,
           upper(trim(calendar_name)) AS calendar_name, event_date,
           upper(trim(holiday_type)) AS holiday_type, upper(trim(event_name)) AS event_name,
           start_time, end_time
    FROM city_events
    WHERE starts_with(trim(calendar_id), 'BR') AND regexp_full_match(substr(trim(calendar_id), 3), '[0-9]+')
      AND event_date IS NOT NULL)
