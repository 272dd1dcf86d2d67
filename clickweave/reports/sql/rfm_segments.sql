WITH buyers AS (
    SELECT customer_id, days_since_last_transaction AS recency_days, total_transactions AS frequency,
        round(total_transaction_value * 100)::BIGINT AS monetary_cents
    FROM @customer_profiles
    WHERE total_transactions > 0
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary_cents) - 1) // count(*) OVER ())::INT AS m_score,
    concat(r_score, f_score, m_score) AS segment
FROM buyers
