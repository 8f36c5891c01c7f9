-- Volume, share, outcome amounts, subscriptions and demographics per region and claim type.
SELECT region, claim_type, total_claims, total_claim_amount, avg_claim_amount,
       CAST(round(CAST(total_claims AS DECIMAL(20, 0)) * 100 / sum(total_claims) OVER (PARTITION BY region), 2)
            AS DECIMAL(5, 2)) AS percentage_of_total_claims,
       total_pending_claim_amount, total_paid_claim_amount, total_rejected_claim_amount,
       number_of_annual_policy_subscriptions, number_of_monthly_policy_subscriptions,
       average_policy_duration, total_policy_premium_amount, average_age_of_customer,
       no_of_male_customers, no_of_female_customers
FROM (
    SELECT c.region, c.claim_type, count(*) AS total_claims, sum(c.claim_amount) AS total_claim_amount,
           avg(c.claim_amount) AS avg_claim_amount,
           sum(CASE WHEN p.payment_status = 'Pending' THEN p.payment_amount ELSE 0 END) AS total_pending_claim_amount,
           sum(CASE WHEN p.payment_status = 'Paid' THEN p.payment_amount ELSE 0 END) AS total_paid_claim_amount,
           sum(CASE WHEN p.payment_status = 'Rejected' THEN p.payment_amount ELSE 0 END) AS total_rejected_claim_amount,
           count(*) FILTER (WHERE pp.payment_frequency = 'Annual') AS number_of_annual_policy_subscriptions,
           count(*) FILTER (WHERE pp.payment_frequency = 'Monthly') AS number_of_monthly_policy_subscriptions,
           avg(CAST(CASE WHEN c.policy_end_date >= c.policy_start_date
                         THEN date_part('year', age(c.policy_end_date, c.policy_start_date))
                         ELSE -date_part('year', age(c.policy_start_date, c.policy_end_date)) END AS DOUBLE))
               AS average_policy_duration,
           sum(CASE WHEN pp.payment_frequency = 'Annual' THEN pp.premium_amount ELSE pp.premium_amount * 12 END)
               AS total_policy_premium_amount,
           avg(c.customer_age) AS average_age_of_customer,
           count(*) FILTER (WHERE c.customer_gender = 'Male') AS no_of_male_customers,
           count(*) FILTER (WHERE c.customer_gender = 'Female') AS no_of_female_customers
    FROM claims_master c
    LEFT JOIN claims_payment p ON p.claim_id = c.claim_id
    LEFT JOIN policy_premium pp ON pp.policy_id = c.policy_id
    GROUP BY c.region, c.claim_type
)
