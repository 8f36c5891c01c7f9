-- claims_master as loaded: one row per claim, latest version winning.
SELECT * FROM claims_master
