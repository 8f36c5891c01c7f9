-- Claim history per claim customer over payments joined to claims and policies.
SELECT customer_id, total_claims, total_paid_claims, total_rejected_claims, total_pending_claims,
       total_claim_amount, avg_claim_amount, last_claim_date, first_claim_date, avg_premium_amount,
       distinct_claim_types,
       CAST(last_claim_date - first_claim_date AS INTEGER) AS days_between_first_and_last_claim,
       CAST(last_claim_date - first_start AS INTEGER) AS days_since_policy_start_to_last_claim,
       CAST(last_end - first_start AS INTEGER) AS policy_duration_in_days,
       CAST(round(CAST(total_rejected_claims AS DECIMAL(20, 0)) / total_claims, 2) AS DECIMAL(10, 2)) AS rejected_claim_ratio,
       CAST(round(CAST(total_paid_claims AS DECIMAL(20, 0)) / total_claims, 2) AS DECIMAL(10, 2)) AS paid_claim_ratio,
       CAST(round(CAST(total_pending_claims AS DECIMAL(20, 0)) / total_claims, 2) AS DECIMAL(10, 2)) AS pending_claim_ratio
FROM (
    SELECT c.customer_id, count(*) AS total_claims,
           count(*) FILTER (WHERE p.payment_status = 'Paid') AS total_paid_claims,
           count(*) FILTER (WHERE p.payment_status = 'Rejected') AS total_rejected_claims,
           count(*) FILTER (WHERE p.payment_status = 'Pending') AS total_pending_claims,
           sum(c.claim_amount) AS total_claim_amount, avg(c.claim_amount) AS avg_claim_amount,
           max(c.claim_date) AS last_claim_date, min(c.claim_date) AS first_claim_date,
           avg(pp.premium_amount) AS avg_premium_amount, count(DISTINCT c.claim_type) AS distinct_claim_types,
           min(c.policy_start_date) AS first_start, max(c.policy_end_date) AS last_end
    FROM claims_payment p
    JOIN claims_master c ON c.claim_id = p.claim_id
    JOIN policy_premium pp ON pp.policy_id = c.policy_id
    GROUP BY c.customer_id
)
