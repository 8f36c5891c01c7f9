-- policy_premium as loaded: one row per policy, latest version winning.
SELECT * FROM policy_premium
