SELECT *, coalesce(lag(row_count) OVER (ORDER BY stage_no) - row_count, 0) AS dropped
FROM (VALUES
    (1, 'raw', (SELECT count(*) FROM raw_reviews)),
    (2, 'distinct', (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_reviews))),
    (3, 'staged', (SELECT count(*) FROM stg_reviews)),
    (4, 'fact', (SELECT count(*) FROM fct_reviews)),
    (5, 'focal', (SELECT count(*) FROM fct_reviews WHERE is_focal)),
    (6, 'desire', (SELECT count(*) FROM fct_reviews WHERE is_focal AND desire_flag)),
    (7, 'themed', (SELECT count(desire_category) FROM fct_reviews WHERE is_focal AND desire_flag))
) AS stages(stage_no, stage, row_count)
