-- Loyalty account to order user mapping, one row per id.
SELECT id, order_user_id FROM loyalty_users
