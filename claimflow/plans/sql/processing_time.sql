-- Days from claim to each matched payment, beside statistics over all of them.
SELECT c.claim_id, c.claim_type, c.claim_amount, p.payment_date, p.payment_status, c.claim_date,
       CAST(p.payment_date - c.claim_date AS INTEGER) AS processing_time_days,
       CAST(min(p.payment_date - c.claim_date) OVER () AS INTEGER) AS min_processing_time_days,
       CAST(max(p.payment_date - c.claim_date) OVER () AS INTEGER) AS max_processing_time_days,
       avg(p.payment_date - c.claim_date) OVER () AS avg_processing_time_days,
       quantile_cont(CAST(p.payment_date - c.claim_date AS DOUBLE), 0.5) OVER () AS median_processing_time_days,
       stddev_samp(p.payment_date - c.claim_date) OVER () AS std_dev_processing_time_days
FROM claims_payment p JOIN claims_master c ON c.claim_id = p.claim_id
