-- uses: stg_inventory, clean_orders, fct_order_items
WITH counts AS (
    SELECT location_id, menu_item_id, snapshot_date, min(on_hand_qty) AS on_hand_qty
    FROM stg_inventory GROUP BY ALL
),
sales AS (
    SELECT store_location_id, menu_item_id AS item, order_date, quantity
    FROM fct_order_items JOIN clean_orders USING (order_id) WHERE quantity > 0
)
SELECT location_id, menu_item_id, snapshot_date, on_hand_qty,
    coalesce(sum(quantity), 0)::DECIMAL(20, 2) AS units_sold,
    if(on_hand_qty < 0, 0, on_hand_qty)::DOUBLE * 28 / nullif(units_sold, 0) AS days_of_cover
FROM counts
LEFT JOIN sales ON store_location_id = location_id AND item = menu_item_id
    AND order_date BETWEEN snapshot_date - 28 AND snapshot_date - 1
GROUP BY location_id, menu_item_id, snapshot_date, on_hand_qty
