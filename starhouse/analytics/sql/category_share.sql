-- Each category's percentage of all sales.
-- uses: revenue_by_category
SELECT
    *,
    concat(
        round((100 * total_sales::HUGEINT / nullif(overall_sales, 0))::DECIMAL(30, 12), 2)
            .concat().rtrim('0').rtrim('.'),
        '%'
    ) AS percentage_of_total
FROM (
    SELECT category, total_revenue AS total_sales,
        (SELECT sum(total_revenue) FROM revenue_by_category)::BIGINT AS overall_sales
    FROM revenue_by_category
)
