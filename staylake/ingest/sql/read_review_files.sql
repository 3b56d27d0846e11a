SELECT path AS source_path, field[1] AS review_id, field[2] AS booking_id, field[3] AS listing_id,
       field[4] AS reviewer_id, field[5] AS rating, field[6] AS cleanliness,
       field[7] AS communication, field[8] AS location, field[9] AS value,
       field[10] AS review_text, field[11] AS reviewed_at, ingestion_date
FROM loaded_records
WHERE entity = 'reviews'
