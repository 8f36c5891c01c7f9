-- Premium summary per fixed premium range, null premiums as 'Unknown'.
SELECT premium_bucket, count(*) AS policy_count, avg(premium_amount) AS avg_premium,
       min(premium_amount) AS min_premium, max(premium_amount) AS max_premium
FROM (
    SELECT premium_amount,
           CASE WHEN premium_amount IS NULL THEN 'Unknown' WHEN premium_amount < 1000 THEN '0-1000'
                WHEN premium_amount <= 2500 THEN '1000-2500' WHEN premium_amount <= 5000 THEN '2500-5000'
                ELSE '5000+' END AS premium_bucket
    FROM policy_premium
)
GROUP BY premium_bucket
