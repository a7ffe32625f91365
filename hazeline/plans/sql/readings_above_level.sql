SELECT * EXCLUDE (received_at) FROM readings WHERE reading_value > 100
