-- Ranks that pass the staging table's not-null and non-negative rules.
SELECT id, name, bonus_percent, min_payment_threshold FROM loyalty_ranks
WHERE name IS NOT NULL AND bonus_percent IS NOT NULL AND min_payment_threshold IS NOT NULL
  AND bonus_percent >= 0 AND min_payment_threshold >= 0
