-- Customers ranked by revenue, with the cumulative share.
-- uses: revenue_by_customer
SELECT
    customer_key,
    total_revenue,
    row_number() OVER best_first AS revenue_rank,
    (sum(total_revenue) OVER best_first)::BIGINT AS running_revenue,
    sum(total_revenue) OVER best_first / sum(total_revenue) OVER () AS running_share
FROM revenue_by_customer
WHERE customer_key IS NOT NULL AND total_revenue > 0
WINDOW best_first AS (ORDER BY total_revenue DESC, customer_key)
