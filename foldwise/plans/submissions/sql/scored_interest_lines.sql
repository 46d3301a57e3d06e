SELECT DISTINCT file_name, listing_id, low, medium, high, interest_level
FROM submissions JOIN listings USING (listing_id)
WHERE starts_with(file_name, 'interest_') AND interest_level IS NOT NULL AND low + medium + high IS NOT NULL
