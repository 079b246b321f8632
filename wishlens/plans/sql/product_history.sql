WITH days AS (
    SELECT product_id,
        try_cast(regexp_extract(submission_time, '^(\d{4}-\d\d-\d\d)($|[ T])', 1) AS DATE) AS day,
        min({'product_name': product_name, 'brand_name': brand_name, 'price_usd': price_usd}) AS state
    FROM raw_reviews
    WHERE product_id || product_name || brand_name || price_usd || day IS NOT NULL
    GROUP BY product_id, day
), islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY product_id ORDER BY day)
            - row_number() OVER (PARTITION BY product_id, state ORDER BY day) AS island
    FROM days
), runs AS (
    SELECT product_id, state, min(day) AS valid_from FROM islands GROUP BY product_id, state, island
)
SELECT product_id, row_number() OVER history::INT AS version, state.product_name, state.brand_name,
    state.price_usd, valid_from, lead(valid_from) OVER history AS valid_to
FROM runs
WINDOW history AS (PARTITION BY product_id ORDER BY valid_from)
