SELECT
    fpc_id, session_id, customer_id, session_number, signed_in, session_start_at,
    session_channel_grouping, transactions, transaction_value
FROM @attributed_sessions
