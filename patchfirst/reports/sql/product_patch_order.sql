WITH products AS (
    SELECT
        vendor_project,
        product,
        count(*) AS entry_count,
        round(coalesce(sum(epss_score::DECIMAL(18, 12)), 0), 5) AS expected
    FROM ${kev_risk_ranked}
    GROUP BY vendor_project, product
)
SELECT
    row_number() OVER by_risk AS patch_order,
    vendor_project, product, entry_count,
    expected::DOUBLE AS expected_exploited,
    sum(expected) OVER by_risk / nullif(sum(expected) OVER (), 0) AS cumulative_share
FROM products
WINDOW by_risk AS (ORDER BY expected DESC, vendor_project NULLS LAST, product NULLS LAST)
