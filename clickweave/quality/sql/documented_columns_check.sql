WITH filled AS (
    SELECT 'fct_sessions' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM @session_facts
    UNION ALL BY NAME
    SELECT 'dim_customer_identity' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM @customer_identities
    UNION ALL BY NAME
    SELECT 'dim_customer' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM @customer_profiles
    UNION ALL BY NAME
    SELECT 'fct_channel_performance' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM @channel_performance
),
built AS (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled_rows
),
missing(table_name, column_name) AS (
    VALUES ('fct_sessions', 'newsletter_subscriptions'),
        ('dim_customer', 'channel_most_freq'), ('dim_customer', 'item_interactions')
)
SELECT
    table_name, column_name,
    CASE
        WHEN column_name IN ('last_viewed_items', 'most_viewed_items', 'most_viewed_categories')
            OR (table_name = 'fct_sessions' AND column_name = 'newsletter_subscription')
            THEN 'undocumented'
        ELSE 'ok'
    END AS status,
    row_count, row_count - filled_rows AS null_rows
FROM built
UNION ALL
SELECT table_name, column_name, 'missing', row_count, NULL FROM missing JOIN filled USING (table_name)
