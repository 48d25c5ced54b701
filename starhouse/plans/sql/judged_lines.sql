-- Each data line of the six feeds with its fields, and the reason if it cannot be loaded.
SELECT
    feed,
    line_text,
    [nullif(field, '') FOR field IN fields] AS f,
    CASE
        WHEN len(fields) <> len(kinds) THEN 'field_count'
        WHEN NOT list_bool_and([
            field = '' OR CASE kinds[place]
                WHEN 'text' THEN true
                WHEN 'int' THEN try_cast(regexp_extract(field, '^-?\d+$') AS INT) IS NOT NULL
                WHEN 'bigint' THEN try_cast(regexp_extract(field, '^-?\d+$') AS BIGINT) IS NOT NULL
                ELSE regexp_full_match(field[1:10], '\d{4}-\d\d-\d\d')
                    AND field NOT LIKE '0000%'
                    AND try_strptime(field[1:10], '%Y-%m-%d') IS NOT NULL
                    AND (
                        field[11:] = ''
                        OR kinds[place] = 'time'
                            AND regexp_full_match(field[11:], ' ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                    )
            END
            FOR field, place IN fields
        ]) THEN 'bad_value'
        WHEN list_bool_or([kinds[place] = 'text' AND length(field) > 50 FOR field, place IN fields])
            THEN 'too_long'
    END AS reason
FROM (
    SELECT feed, regexp_replace(l.line_text, '\r\z', '') AS line_text,
        string_split(regexp_replace(l.line_text, '\r\z', ''), ',') AS fields
    FROM feed_lines AS l
    WHERE line_no <> 1
)
JOIN (
    VALUES
        ('crm_cust_info', ['bigint', 'text', 'text', 'text', 'text', 'text', 'text']),
        ('crm_prd_info', ['bigint', 'text', 'text', 'int', 'text', 'time', 'time']),
        ('crm_sales_details', ['text', 'text', 'bigint', 'int', 'int', 'int', 'int', 'int', 'int']),
        ('erp_cust_az12', ['text', 'date', 'text']),
        ('erp_loc_a101', ['text', 'text']),
        ('erp_px_cat_g1v2', ['text', 'text', 'text', 'text'])
) AS formats (feed, kinds) USING (feed)
