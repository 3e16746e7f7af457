-- uses: drop_orphan_items
SELECT order_item_id, * EXCLUDE (order_item_id)
FROM drop_orphan_items
