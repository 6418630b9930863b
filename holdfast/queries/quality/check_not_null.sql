SELECT * EXCLUDE (value) FROM checked_values WHERE value IS NULL
