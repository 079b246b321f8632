SELECT extract_listings.*, lower(name) AS product_key, brand_key, brand_key IN (FROM focal_spellings) AS is_focal
FROM extract_listings JOIN current_pages USING (source, snapshot_date)
