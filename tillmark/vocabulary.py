"""Business codes and reference data for the chain."""

import datetime

# Date of the current export. The named queries use it as the default run date.
EXPORT_DATE = datetime.date(2024, 6, 28)

# Stored customer segments, by code.
SEGMENT_NAMES = {1: "New", 2: "Casual", 3: "Loyal", 4: "At Risk"}
LOYAL = 3
AT_RISK = 4

# Promotion group for orders without a promotion, used as the control group in every comparison.
NO_PROMO = "No_Promo"

# Accepted values for the data tests.
MENU_CATEGORIES = ("Bakery", "Coffee", "Food", "Tea", "Chocolate", "Cold")
CHANNELS = ("app", "email", "sms", "in-store screen")

# Marketing's list of seasonal menu items.
SEASONAL_ITEMS = (
    "Frostfern Latte",
    "Emberleaf Mocha",
    "Solstice Cortado",
    "Hearthspice Chai",
    "Snowquill Tisane",
    "Lantern Cocoa",
    "Harvestmoon Bun",
    "Yulebark Twist",
    "Thawberry Tart",
    "Bonfire Melt",
    "Midsummer Fizz",
    "Blossomrain Cooler",
)
