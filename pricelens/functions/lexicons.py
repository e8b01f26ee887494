"""Keyword lists, weights and patterns the text features are defined by.

These values fix what each feature means; they are listed plainly, in the
order that matters (the first hit wins where an order is stated).
"""

from __future__ import annotations

# Unit classes of the grocery and deep-image presets, tested in this order by
# substring: weight, then volume, then count.
UNIT_CLASSES_GROCERY = [
    ("weight", ["ounce", "oz", "pound", "lb", "gram", "g", "kg"]),
    ("volume", ["fl oz", "fluid", "liter", "l", "ml", "gallon"]),
    ("count", ["count", "ct", "piece", "pc"]),
]

# Unit classes of the simple-image preset (same rule, shorter lists).
UNIT_CLASSES_SIMPLE = [
    ("weight", ["ounce", "oz", "pound", "gram"]),
    ("volume", ["fl oz", "fluid", "liter", "ml"]),
    ("count", ["count", "ct", "piece"]),
]

# Unit classes of the robust preset, matched as whole words, in this order.
UNIT_WORD_PATTERNS_ROBUST = [
    ("weight", r"oz|ounce|pound|gram|kg", "opgk"),
    ("volume", r"fl\s*oz|liter|ml", "flm"),
    ("count", r"count|ct|piece", "cp"),
]

# Pack-count patterns (over lower-cased text), named a to i.
PACK_PATTERNS = {
    "a": r"ipq[:\s]*([0-9]+)",
    "b": r"pack[:\s]*of[:\s]*([0-9]+)",
    "c": r"\(pack\s+of\s+([0-9]+)\)",
    "d": r"([0-9]+)[:\s]*pack",
    "e": r"quantity[:\s]*([0-9]+)",
    "f": r"set[:\s]*of[:\s]*([0-9]+)",
    "g": r"([0-9]+)[:\s]*piece",
    "h": r"([0-9]+)\s*per\s*case",
    "i": r"-\s*([0-9]+)\s*per\s*case",
}
PACK_RULES = {
    "grocery": (["a", "b", "c", "d", "e", "f", "g", "h", "i"], 1, 100),
    "image": (["a", "b", "c"], 1, 100),
    "general": (["a", "b", "d", "e", "f", "g"], 1, 100),
}
# The robust preset: ipq, pack of, "<n> pack" (no colon), accepted in 1..1000.
PACK_PATTERNS_ROBUST = [
    r"ipq[:\s]*([0-9]+)",
    r"pack[:\s]*of[:\s]*([0-9]+)",
    r"([0-9]+)\s*pack",
]
PACK_RANGE_ROBUST = (1, 1000)

# Measure patterns of the robust preset: a labelled value, else a number before a unit.
MEASURE_PATTERNS_ROBUST = [
    r"value[:\s]+([0-9]+\.?[0-9]*)",
    r"([0-9]+\.?[0-9]*)\s*(?:oz|ounce|gram|g|kg|lb|liter|ml)",
]
MEASURE_RANGE_ROBUST = (0.01, 50000.0)

# Brand weights of the grocery preset.
BRAND_WEIGHTS_GROCERY = [
    ("apple", 5), ("microsoft", 5), ("bose", 5),
    ("samsung", 4), ("sony", 4), ("google", 4), ("nike", 4), ("adidas", 4), ("canon", 4), ("nikon", 4),
    ("lg", 3), ("dell", 3), ("hp", 3), ("lenovo", 3), ("asus", 3), ("philips", 3),
]
# The general presets add four brands and flag seven of them.
BRAND_WEIGHTS_GENERAL = BRAND_WEIGHTS_GROCERY + [
    ("bosch", 4), ("puma", 3), ("oneplus", 3), ("xiaomi", 2),
]
BRAND_FLAGS_GENERAL = ["apple", "samsung", "sony", "nike", "microsoft", "canon", "bose"]

# Category keywords of the grocery preset (substring tests).
CATEGORIES_GROCERY = [
    ("food", ["food", "snack", "candy", "cookie", "sauce", "seasoning", "spice", "tea", "coffee"]),
    ("electronics", ["phone", "laptop", "tablet", "computer", "tv", "camera"]),
    ("clothing", ["shirt", "pant", "dress", "jean", "jacket", "shoe"]),
    ("home", ["furniture", "table", "chair", "sofa", "bed"]),
    ("kitchen", ["cookware", "pan", "pot", "knife", "blender"]),
    ("beauty", ["cosmetic", "perfume", "makeup", "skincare"]),
]
# The deep-image preset drops a few of the grocery keywords.
CATEGORIES_DEEP_IMAGE = [
    ("food", ["food", "snack", "candy", "sauce", "seasoning", "tea", "coffee"]),
    ("electronics", ["phone", "laptop", "tablet", "computer", "camera"]),
    ("clothing", ["shirt", "pant", "dress", "shoe"]),
    ("home", ["furniture", "table", "chair", "bed"]),
    ("kitchen", ["cookware", "pan", "pot", "blender"]),
    ("beauty", ["cosmetic", "perfume", "makeup"]),
]
# Category keywords of the simple-image preset.
CATEGORIES_SIMPLE = [
    ("food", ["food", "snack", "sauce", "tea", "coffee"]),
    ("electronics", ["phone", "laptop", "computer"]),
]
# Category keywords of the general presets, in declared order (ties go to the earlier).
CATEGORIES_GENERAL = [
    ("electronics", ["phone", "laptop", "tablet", "computer", "tv", "camera",
                     "headphone", "speaker", "watch", "earphone", "monitor"]),
    ("clothing", ["shirt", "pant", "dress", "jean", "jacket", "shoe", "sneaker"]),
    ("home", ["furniture", "table", "chair", "sofa", "bed", "lamp"]),
    ("kitchen", ["cookware", "pan", "pot", "knife", "blender", "oven"]),
    ("beauty", ["cosmetic", "perfume", "makeup", "skincare", "shampoo"]),
    ("sports", ["fitness", "gym", "yoga", "dumbbell", "cycle", "ball"]),
    ("books", ["book", "novel", "textbook", "guide"]),
    ("toys", ["toy", "game", "puzzle", "doll"]),
]
# Whole-word category and premium words of the robust preset.
WORD_FLAGS_ROBUST = [
    ("food", ["food", "snack", "sauce", "tea", "coffee"]),
    ("electronics", ["phone", "laptop", "computer"]),
    ("health", ["vitamin", "supplement"]),
]
PREMIUM_WORDS_ROBUST = ["premium", "luxury", "organic"]

# Premium and budget keywords (substring tests).
PREMIUM_GROCERY = ["premium", "luxury", "pro", "plus", "ultra", "max", "gourmet", "culinary", "original"]
BUDGET_GROCERY = ["basic", "standard", "lite", "mini", "essential"]
PREMIUM_DEEP_IMAGE = ["premium", "luxury", "pro", "gourmet", "original"]
PREMIUM_SIMPLE = ["premium", "luxury", "gourmet", "original"]
PREMIUM_GENERAL = ["premium", "luxury", "pro", "plus", "ultra", "max", "deluxe", "elite", "supreme",
                   "professional", "advanced"]
BUDGET_GENERAL = BUDGET_GROCERY + ["simple"]
COLORS_GENERAL = ["black", "white", "red", "blue", "green"]

# Diet flags of the grocery preset.
DIET_GROCERY = [
    ("gluten_free", ["gluten free", "gluten-free"]),
    ("organic", ["organic"]),
    ("non_gmo", ["non-gmo", "non gmo"]),
    ("kosher", ["kosher"]),
    ("natural", ["natural"]),
]

# Attribute flags of the general presets.
FEATURE_FLAGS_GENERAL = [
    ("feat_wireless", ["wireless", "bluetooth", "wifi"]),
    ("feat_original", ["original", "genuine"]),
    ("feat_warranty", ["warranty", "guarantee"]),
    ("feat_waterproof", ["waterproof", "water-resistant"]),
    ("feat_rechargeable", ["rechargeable", "battery"]),
    ("feat_smart", ["smart", "ai"]),
    ("feat_hd", ["hd", "4k", "uhd"]),
]
MATERIAL_FLAGS_GENERAL = [
    ("expensive_mat", ["leather", "gold", "silver", "steel", "aluminum", "titanium", "wood"]),
    ("cheap_mat", ["plastic", "rubber", "synthetic"]),
    ("is_new", ["new", "latest", "2024", "2025"]),
]
SIZE_WORDS_GENERAL = ["small", "medium", "large", "xl"]

# Category keywords of the tabular preset: the first one found, in this list order, wins.
TABULAR_CATEGORIES = [
    "milk", "soap", "chips", "rice", "phone", "charger", "bottle", "shampoo", "oil", "detergent",
    "juice", "snack", "cable", "toothpaste", "cream", "perfume", "earphones", "camera", "tea",
    "coffee", "battery", "sauce", "jam", "marinade", "gummi", "bar", "wine", "cereal",
]

# Quantity scale factors of the tabular preset, keyed by unit.
QUANTITY_SCALE = [
    (["kg", "liter", "litres", "l"], 1000.0),
    (["mg"], 0.001),
    (["tb"], 1024.0),
]
