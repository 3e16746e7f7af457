SELECT locationid AS location_id, menuitemid AS menu_item_id, snapshotdate AS snapshot_date,
    onhandqty AS on_hand_qty
FROM raw_inventory
