-- Processing-time statistics and mean claim amount per claim type and region.
SELECT c.claim_type, c.region, count(*) AS total_claims,
       avg(p.payment_date - c.claim_date) AS avg_processing_time_days,
       CAST(min(p.payment_date - c.claim_date) AS INTEGER) AS min_processing_time_days,
       CAST(max(p.payment_date - c.claim_date) AS INTEGER) AS max_processing_time_days,
       quantile_cont(CAST(p.payment_date - c.claim_date AS DOUBLE), 0.5) AS median_processing_time_days,
       stddev_samp(p.payment_date - c.claim_date) AS std_dev_processing_time_days,
       avg(c.claim_amount) AS avg_claim_amount
FROM claims_payment p JOIN claims_master c ON c.claim_id = p.claim_id
GROUP BY c.claim_type, c.region
