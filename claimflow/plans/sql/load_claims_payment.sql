-- claims_payment as loaded: one row per payment, latest version winning.
SELECT * FROM claims_payment
