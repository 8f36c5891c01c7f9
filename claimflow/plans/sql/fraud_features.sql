-- Fraud indicators per payment whose claim has details and a policy.
SELECT * EXCLUDE (tr_mean, pr_mean, overall_mean) FROM (
    SELECT b.claim_id, b.customer_id, b.claim_date, b.claim_amount, b.claim_type, b.region, b.customer_age,
           b.customer_gender, b.policy_start_date, b.policy_end_date, b.payment_date, b.payment_amount,
           b.payment_status, b.diagnosis, b.provider, b.service_date, b.premium_amount, b.payment_frequency,
           b.last_payment_date,
           COALESCE((b.claim_type = 'Health' AND b.diagnosis IN ('Dental Cleaning'))
                 OR (b.claim_type = 'Travel' AND b.diagnosis IN ('Diabetes', 'Dental Cleaning'))
                 OR (b.claim_type = 'Dental' AND b.diagnosis IN ('Diabetes', 'Fracture', 'Hypertension')), FALSE)
               AS is_claim_type_and_diagnosis_mismatch,
           CASE WHEN b.customer_age BETWEEN 0 AND 18 THEN '0-18' WHEN b.customer_age BETWEEN 19 AND 30 THEN '19-30'
                WHEN b.customer_age BETWEEN 31 AND 50 THEN '31-50' WHEN b.customer_age BETWEEN 51 AND 65 THEN '51-65'
                ELSE '65+' END AS age_group,
           COALESCE(CASE WHEN b.payment_frequency = 'Monthly' THEN b.premium_amount * 12 ELSE b.premium_amount END, 0)
               AS annual_premium_amount,
           count(*) FILTER (WHERE b.payment_status = 'Paid') OVER (PARTITION BY b.customer_id) AS no_of_payments_completed,
           count(*) FILTER (WHERE b.payment_status = 'Pending') OVER (PARTITION BY b.customer_id) AS no_of_payments_pending,
           count(*) FILTER (WHERE b.payment_status = 'Rejected') OVER (PARTITION BY b.customer_id) AS no_of_payments_rejected,
           COALESCE(b.service_date > b.claim_date, FALSE) AS is_claim_date_before_service_date,
           CAST(NULLIF(b.policy_end_date - b.policy_start_date, 0) AS INTEGER) AS policy_duration_in_days,
           avg(b.claim_amount) OVER (PARTITION BY b.claim_type, b.region) AS tr_mean,
           avg(b.claim_amount) OVER (PARTITION BY b.provider) AS pr_mean,
           avg(b.claim_amount) OVER () AS overall_mean,
           abs(b.claim_amount - avg(b.claim_amount) OVER (PARTITION BY b.claim_type, b.region)) AS claim_amount_discrepancy,
           avg(b.claim_amount) OVER (PARTITION BY b.provider) - avg(b.claim_amount) OVER () AS provider_claim_amount_deviation
    FROM (SELECT c.*, p.payment_date, p.payment_amount, p.payment_status, d.diagnosis, d.provider, d.service_date,
                 pp.premium_amount, pp.payment_frequency, pp.last_payment_date
          FROM claims_payment p
          JOIN claims_master c ON c.claim_id = p.claim_id
          JOIN claim_details d ON d.claim_id = c.claim_id
          JOIN policy_premium pp ON pp.policy_id = c.policy_id) b
) WHERE claim_type IS NOT NULL AND region IS NOT NULL AND provider IS NOT NULL
