WITH
-- use: campaign_days
done AS (SELECT 1)
SELECT campaign_code, day FROM camp_days
