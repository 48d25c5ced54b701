-- Both systems' gender of each customer, and the one that wins.
-- uses: matched_customers
SELECT cst_id, cst_gndr, gen, new_gen FROM matched_customers
