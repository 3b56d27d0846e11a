SELECT * EXCLUDE (arrived_at) FROM booking_deliveries
