"""Column names and business codes shared across the retailer's systems."""

MEMBER_COL = "mbrshp_sid"
WEEK_COL = "week_end"
RECEIPT_COL = "purch_hdr_id"
PURCHASE_DATE_COL = "purch_dt"
OFFER_COL = "cpn_nbr"
CAMPAIGN_COL = "experiment_id"
CATEGORY_COL = "category_cd"
PLACEMENT_KEY = (CAMPAIGN_COL, "cell_id", MEMBER_COL)

# Sales categories of a receipt line.
STORE_SALES = "03"
FUEL_SALES = "01"

# Sales channels of a receipt, and the site number of the online shop.
NON_FUEL_CHANNELS = ("10", "30", "40")
FUEL_CHANNEL = "60"
ONLINE_SITE = 549

# Merchandise classes: non-merchandise, fuel, and restricted (excluded from online and offer spend).
NON_MERCHANDISE_CLASSES = ("402030190", "402030191", "203010098")
FUEL_CLASS = "A01010001"
RESTRICTED_CLASS = "B01010003"

# Discount types of a receipt line.
PAPER_DISCOUNT = "ZPAP"
DIGITAL_DISCOUNT = "ZCOU"
CLIPLESS_DISCOUNT = "ZCLP"
ECOMMERCE_DISCOUNT = "ZECM"

# Coupon tender types, including the one for digital coupons.
COUPON_TENDERS = ("CPN", "PCUM", "PCUS", "PCUE", "PCUB", "PCUR")
DIGITAL_TENDER = "PCUE"

# Product levels mapped to their code columns, in the order in which promotion exclusions are inherited.
LEVELS = {"AH4": "ah4_cd", "AH5": "ah5_cd", "ARTICLE": "article_nbr", "BRAND": "brand"}

HOUSE_ACCOUNT_PREFIX = "088"
CARD_NUMBER_LENGTH = 11
NEW_MEMBER_DAYS = 150
RESELLER_YEARLY_SPEND = 500_000
LOOKBACK_WEEKS = (4, 8, 12, 26, 52)
YEAR_WEEKS = 52
