SELECT desire_category, desire_count, desire_count / 0.015 AS buyers, buyers * 0.30 AS customers,
    customers * 115 AS revenue_usd
FROM whitespace_summary
