-- Columns, rows and nulls of each object of the star schema.
-- uses: profile_columns
SELECT object_name, count(*)::INT AS column_count, row_count, sum(null_count)::BIGINT AS null_values
FROM profile_columns
GROUP BY ALL
