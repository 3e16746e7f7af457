SELECT menuitemid AS menu_item_id, itemname AS item_name, category,
    -- Marketing's list of seasonal items.
    coalesce(itemname IN (
        'Frostfern Latte', 'Emberleaf Mocha', 'Solstice Cortado', 'Hearthspice Chai',
        'Snowquill Tisane', 'Lantern Cocoa', 'Harvestmoon Bun', 'Yulebark Twist',
        'Thawberry Tart', 'Bonfire Melt', 'Midsummer Fizz', 'Blossomrain Cooler'
    ), false) AS is_seasonal
FROM raw_menu_items
