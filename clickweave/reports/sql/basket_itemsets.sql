WITH RECURSIVE entries AS (
    SELECT ecommerce.transaction_id AS basket, unnest(items).item_id AS item
    FROM @staged_events
    WHERE event_name = 'purchase' AND ecommerce.transaction_id NOT IN ('', '(not set)')
),
contents AS (
    SELECT basket, item, count(*) OVER (PARTITION BY item) AS holders, count(DISTINCT basket) OVER () AS all_baskets
    FROM entries
    WHERE item IS NOT NULL
    GROUP BY basket, item
),
subsets(basket, itemset, size, last_item, by_chance, all_baskets) AS (
    SELECT basket, item, 1, item, holders / all_baskets, all_baskets FROM contents
    UNION ALL
    SELECT s.basket, itemset || '|' || item, size + 1, item, by_chance * holders / s.all_baskets, s.all_baskets
    FROM subsets s
    JOIN contents c ON c.basket = s.basket AND item > last_item
    WHERE size < 4 AND holders >= 2
)
SELECT itemset, size, count(*) AS baskets, count(*) / all_baskets / by_chance AS lift
FROM subsets
GROUP BY itemset, size, all_baskets, by_chance
HAVING baskets >= 2 AND baskets * 2000 >= all_baskets
