"""Vocabularies and thresholds of the default phone-listing profile.

Every operator takes these as arguments; the values here are the defaults.
"""

from __future__ import annotations

import datetime as _dt

SEED = 42

# The ten canonical listing conditions, in catalogue order.
CONDITIONS = [
    "Parts Only",
    "Pre-Owned",
    "Good - Refurbished",
    "Very Good - Refurbished",
    "Excellent - Refurbished",
    "Certified - Refurbished",
    "Refurbished",
    "Open Box",
    "New (Other)",
    "Brand New",
]
# Raw marketplace wording that is read as the "Parts Only" condition.
RAW_PARTS_CONDITION = "For parts or not working"

# The 35 phone models, in catalogue order.
MODELS = [
    "8", "8 Plus",
    "X", "XR", "XS", "XS Max",
    "11", "11 Pro", "11 Pro Max",
    "12 Mini", "12", "12 Pro", "12 Pro Max",
    "13 Mini", "13", "13 Pro", "13 Pro Max",
    "14", "14 Plus", "14 Pro", "14 Pro Max",
    "15", "15 Plus", "15 Pro", "15 Pro Max",
    "16e", "16", "16 Plus", "16 Pro", "16 Pro Max",
    "17e", "17", "17 Pro", "17 Pro Max",
    "Air",
]

# Known storage capacities in GB.
STORAGES = [64, 128, 256, 512, 1024, 2048]

CARRIER_STATUSES = ["Locked", "Unlocked"]

# Modelling table features: categorical block order and numeric vector order.
CATEGORICAL = ["condition", "location", "model", "carrier_status"]
NUMERIC = [
    "storage_gb",
    "seller_feedback_pct",
    "seller_feedback_count",
    "product_stars",
    "product_ratings_count",
    "sealed",
    "battery_health_pct",
]
FEATURES = CATEGORICAL + NUMERIC
TARGET_PRICE = "price_cad"
TARGET_SHIPPING = "shipping_cad"
TARGETS = [TARGET_PRICE, TARGET_SHIPPING]

# Raw listing text fields, in snapshot-file column order.
RAW_FIELDS = [
    "listing_id", "title", "condition", "price", "shipping", "seller_name",
    "seller_feedback_pct", "seller_feedback_count", "product_stars",
    "product_ratings_count", "location", "sold_date", "page",
]

# Cleaning thresholds.
PRICE_BOUNDS = (20.0, 4000.0)
SHIPPING_CAP = 500.0
SOLD_MAX_AGE_DAYS = 365
DEFAULT_LOCATION = "Canada"
AS_OF = _dt.date(2026, 7, 7)

# Whole words that mark an accessory or part listing rather than a phone.
ACCESSORY_WORDS = [
    "case", "cover", "screen protector", "protector", "lens", "charger", "cable",
    "box only", "empty box", "back glass", "housing", "bezel", "digitizer", "battery",
]
# Substrings that mark a damaged phone (the Parts Only condition itself stays).
DAMAGE_PATTERN = r"crack|broken|no face ?id"
# Whole words, or a count before a unit word, that mark a multi-device lot.
LOT_WORDS = ["lot", "bulk", "wholesale"]
LOT_UNITS = ["pcs", "units", "pieces"]

# Funnel step labels in order; step 0 is the raw input.
FUNNEL_STEPS = [
    "raw",
    "unique listing_id",
    "mentions iphone",
    "not accessory",
    "not damaged",
    "not multi-device lot",
    "known single model",
    "known condition",
    "sold within 12 months",
    "has storage in title",
    "has single price",
    "price within bounds",
    "has seller feedback",
]

# Oversampling defaults.
N_BINS = 5
MIN_BIN_SIZE = 8
BALANCE_FACTOR = 3
JITTER_SCALE = 0.05
SMOTE_MAX_K = 5

# Band and parity defaults.
BAND_QUANTILES = (0.1, 0.9)
PARITY_TOLERANCE = 0.005
N_PARITY = 25


def families(models: list[str] = MODELS) -> list[str]:
    """Model families (text before the first space) in catalogue order."""
    out: list[str] = []
    for m in models:
        fam = m.split(" ", 1)[0]
        if fam not in out:
            out.append(fam)
    return out


FAMILIES = families()
