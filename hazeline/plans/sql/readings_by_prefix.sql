SELECT reading_id, reading_value FROM readings WHERE starts_with(reading_id, 'r-field')
