-- Premium summary per quartile band cut at the continuous quartiles of premiums.
SELECT premium_bucket, count(*) AS policy_count, avg(premium_amount) AS avg_premium,
       min(premium_amount) AS min_premium, max(premium_amount) AS max_premium
FROM (
    SELECT premium_amount,
           CASE WHEN premium_amount <= q[1] THEN 'Q1: 0-25%' WHEN premium_amount <= q[2] THEN 'Q2: 26-50%'
                WHEN premium_amount <= q[3] THEN 'Q3: 51-75%' ELSE 'Q4: 76-100%' END AS premium_bucket
    FROM policy_premium,
         (SELECT quantile_cont(premium_amount, [0.25, 0.5, 0.75]) AS q FROM policy_premium) cuts
)
GROUP BY premium_bucket
