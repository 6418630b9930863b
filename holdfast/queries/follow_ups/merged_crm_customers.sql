-- The raw customers after all follow-ups.
SELECT * EXCLUDE (exported_at, change) FROM customers_upsert
