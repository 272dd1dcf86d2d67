WITH entries AS (SELECT session_id, unnest(item_interactions, recursive := true) FROM @session_facts),
viewed AS (
    SELECT session_id, item_id, count(*) OVER (PARTITION BY item_id) AS reach
    FROM entries
    WHERE event_name = 'view_item' AND item_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY session_id, item_id
)
SELECT
    a.item_id, row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id)::INT AS rank,
    b.item_id AS other_item_id, count(*) AS shared_sessions, count(*) / sqrt(a.reach * b.reach) AS similarity
FROM viewed a
JOIN viewed b ON a.session_id = b.session_id AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id, a.reach, b.reach
QUALIFY rank <= 10
