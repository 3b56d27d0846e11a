SELECT listing_id,
       greatest(place.valid_from, host.valid_from) AS valid_from,
       least(place.valid_to, host.valid_to) AS valid_to,
       host_id, price_usd, is_superhost, response_rate
FROM listing_versions place
JOIN host_versions host USING (host_id)
WHERE place.valid_from < host.until AND host.valid_from < place.until
