-- uses: sold_lines
WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, menu_item_id, count(DISTINCT order_id) OVER () AS all_baskets
    FROM sold_lines
),
-- One row per frequent set and basket that holds it.
found AS (
    SELECT order_id, [menu_item_id] AS items, all_baskets FROM contents
    UNION ALL
    SELECT order_id, list_append(items, menu_item_id), c.all_baskets
    FROM found
    JOIN contents AS c USING (order_id)
    WHERE menu_item_id > items[-1]
    QUALIFY 1000 * count(*) OVER (PARTITION BY items, menu_item_id) >= greatest(5000, c.all_baskets)
)
SELECT array_to_string(items, ',') AS item_ids, len(items)::INTEGER AS set_size,
    count(*) AS baskets, count(*) / all_baskets AS support
FROM found
WHERE len(items) > 1
GROUP BY items, all_baskets
