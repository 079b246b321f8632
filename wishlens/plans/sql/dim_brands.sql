SELECT DISTINCT md5(brand_name) AS brand_id, brand_name, coalesce(division, 'Consumer Products') AS division
FROM stg_products LEFT JOIN brand_rules ON spelling = lower(brand_name)
