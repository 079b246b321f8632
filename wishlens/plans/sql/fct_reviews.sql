SELECT * EXCLUDE (product_name, brand_name, brand_key, price_usd, price_tier) FROM branded_facts
