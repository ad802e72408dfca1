ind_months AS (
    SELECT upper(trim(code)) AS code, date_trunc('month', CAST(substr(observed_at, 1, 10) AS DATE))::DATE AS month,
           CAST(value AS DOUBLE) AS value
    FROM indicator_values WHERE value IS NOT NULL),
lag_rows AS (SELECT upper(trim(channel_group)) AS channel_group, upper(trim(indicator_code)) AS code,
                    lag_months FROM indicator_lags),
market_shifted AS (
    SELECT l.channel_group, m.code, CAST(m.month + to_months(l.lag_months) AS DATE) AS shifted_month,
           sum(m.value) AS value
    FROM ind_months m JOIN lag_rows l USING (code) GROUP BY ALL)
