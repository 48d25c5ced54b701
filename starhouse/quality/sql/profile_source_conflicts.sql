-- Combinations of CRM and ERP gender.
-- uses: matched_customers
SELECT cst_gndr, gen, new_gen, count(*) AS row_count FROM matched_customers GROUP BY ALL
