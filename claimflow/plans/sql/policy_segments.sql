-- Claim-to-premium statistics over six policy dimensions.
SELECT region, customer_age_group, customer_gender, policy_duration_bucket, premium_amount_class, payment_frequency,
       count(*) AS number_of_policies, sum(claim_amount) AS total_claim_amount,
       avg(claim_amount) AS average_claim_amount, avg(premium_amount) AS average_premium,
       avg(d) AS average_policy_duration,
       CAST(CAST(avg(claim_amount) / NULLIF(avg(premium_amount), 0) AS VARCHAR) AS DECIMAL(10, 2)) AS claim_to_premium_ratio
FROM (
    SELECT c.region,
           CASE WHEN c.customer_age BETWEEN 0 AND 18 THEN '0-18' WHEN c.customer_age BETWEEN 19 AND 30 THEN '19-30'
                WHEN c.customer_age BETWEEN 31 AND 50 THEN '31-50' WHEN c.customer_age BETWEEN 51 AND 65 THEN '51-65'
                ELSE '65+' END AS customer_age_group,
           c.customer_gender,
           CASE WHEN c.policy_end_date - c.policy_start_date < 365 THEN 'Less than a year'
                WHEN c.policy_end_date - c.policy_start_date <= 730 THEN '1-2 years'
                WHEN c.policy_end_date - c.policy_start_date <= 1095 THEN '2-3 years'
                ELSE '3+ years' END AS policy_duration_bucket,
           CASE WHEN pp.premium_amount < 1000 THEN '0-1000' WHEN pp.premium_amount <= 2500 THEN '1000-2500'
                WHEN pp.premium_amount <= 5000 THEN '2500-5000' ELSE '5000+' END AS premium_amount_class,
           pp.payment_frequency, c.claim_amount, pp.premium_amount,
           c.policy_end_date - c.policy_start_date AS d
    FROM claims_master c JOIN policy_premium pp ON pp.policy_id = c.policy_id
)
GROUP BY ALL
