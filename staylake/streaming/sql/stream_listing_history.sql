SELECT * FROM rebuild_listing_history
