SELECT * EXCLUDE (arrived_at) FROM review_deliveries
