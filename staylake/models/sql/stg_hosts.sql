SELECT * EXCLUDE (arrived_at) FROM host_deliveries
