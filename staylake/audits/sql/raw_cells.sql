{cells_of raw_listings}
UNION ALL {cells_of raw_bookings}
UNION ALL {cells_of raw_reviews}
UNION ALL {cells_of raw_hosts}
