WITH
-- use: campaign_days
done AS (SELECT 1)
SELECT campaign_group, product_number, day FROM campaign_days
