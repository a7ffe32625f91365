SELECT * EXCLUDE (received_at) FROM readings WHERE reading_time > TIMESTAMP '2025-03-31'
