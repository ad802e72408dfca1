holidays_clean AS (
    SELECT CAST(holiday_date AS DATE) AS holiday_date, upper(trim(weekday)) AS weekday,
           upper(trim(holiday_name)) AS holiday_name
    FROM national_holidays
    WHERE holiday_date IS NOT NULL AND weekday IS NOT NULL AND holiday_name IS NOT NULL)
