"""Business constants with their defaults. Every operator takes them as parameters."""

# utm_medium values that mark a paid visit; matched exactly (case and spaces count).
PAID_MEDIUMS = ("cpc", "cpm", "cpa", "cpp", "tg", "youtube", "social")

# utm_source values of the two ad platforms whose spend is reported.
AD_PLATFORMS = ("yandex", "vk")

# CRM status code of a won lead (a purchase).
WON_STATUS = 142

# Names of the two spend feeds, as the tables are called.
FEEDS = ("ya_ads", "vk_ads")

# Exact decimal type of every ratio the reports return.
RATIO_TYPE = "decimal(20,2)"
