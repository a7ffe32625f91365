SELECT * EXCLUDE (received_at), 'chk_positive_value' AS rule_name
FROM readings
WHERE reading_value < 0
