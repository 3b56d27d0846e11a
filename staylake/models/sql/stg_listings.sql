SELECT * EXCLUDE (arrived_at) FROM listing_deliveries
