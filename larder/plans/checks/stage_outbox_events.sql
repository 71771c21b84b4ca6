-- Every outbox event, payload untouched.
SELECT id, event_ts, event_type, event_value FROM bonus_outbox
