-- claim_details as loaded: one row per claim, latest accepted document winning.
SELECT * FROM claim_details
