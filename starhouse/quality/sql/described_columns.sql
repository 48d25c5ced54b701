-- One row per column of the table "subject", which the enclosing statement defines.
SELECT
    unnest(names) AS column_name,
    generate_subscripts(names, 1)::INT AS ordinal_position,
    MAP {'BIGINT': 'bigint', 'INTEGER': 'int', 'VARCHAR': 'string', 'DATE': 'date'}
        [unnest(facts).kind] AS data_type,
    unnest(facts).total AS row_count,
    unnest(facts).total - unnest(facts).filled AS null_count
FROM (
    SELECT [UNPACK(alias(COLUMNS(*)))] AS names, [*COLUMNS(*)] AS facts
    FROM (
        SELECT {'kind': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))}
        FROM subject
    )
)
