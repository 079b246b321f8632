SELECT * RENAME (brand_name AS brand),
    if(lower(brand_name) IN (FROM focal_spellings), 'Luxe', 'Consumer Products') AS division
FROM stg_products
