"""Fixed value lists used by the cleaning job.

These values decide results, so they are stated here once, in plain order.
"""

from __future__ import annotations

# Field texts that a results export uses for "missing"; a field equal to one of
# these (exactly, case included) is read as null.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Event spellings (after title-casing) merged into one name each.
EVENT_RECODES = {
    "Sbd": "Full Power",
    "Fullpower": "Full Power",
    "Full Powerlifting": "Full Power",
    "Bench": "Bench Only",
    "Deadlift": "Deadlift Only",
    "Push Pull": "Push-Pull",
    "Pushpull": "Push-Pull",
}

# Federation placeholders (after stripping) that all mean "federation not known".
FEDERATION_PLACEHOLDERS = ["", "-", "N/A", "na", "NaN", "None"]
UNKNOWN_FEDERATION = "Desconocida"

# Country short forms replaced by the full name, after rarity and continent are settled.
COUNTRY_ALIASES = {
    "USA": "United States",
    "UK": "United Kingdom",
    "Korea": "South Korea",
    "UAE": "United Arab Emirates",
    "PR": "Puerto Rico",
    "TR": "Turkey",
    "IR": "Iran",
}

UNKNOWN = "Unknown"
OTHER = "Other"
NOT_KNOWN = "Desconocido"
POOLED_SEX_LABEL = "Promedio"

# Age bands: (upper edge, label); a band includes its upper edge and excludes the
# lower one.  AgeGroup starts at 0 inclusive, AgeGroupDetailed excludes 0.
AGE_GROUPS = [(23, "Youth"), (35, "Open"), (45, "Masters1"), (55, "Masters2"),
              (100, "Masters3+")]
AGE_GROUPS_DETAILED = [(12, "<12"), (18, "12-17"), (25, "18-24"), (35, "25-34"),
                       (45, "35-44"), (55, "45-54"), (65, "55-64"), (100, "65+")]
AGE_BAND_ORDER = [label for _, label in AGE_GROUPS_DETAILED]

# Bodyweight classes: (lower edge, label); a class includes its lower edge.
# Anything below the first edge is "-59"; a missing bodyweight is "Desconocido".
WEIGHT_CLASSES = [(59, "59-65"), (66, "66-73"), (74, "74-82"), (83, "83-92"),
                  (93, "93-104"), (105, "105-119"), (120, "120+")]
LIGHTEST_WEIGHT_CLASS = "-59"

# Raw-versus-equipped families by case-insensitive substring, first match wins.
RAW_MARKERS = ["raw", "wraps"]
EQUIPPED_MARKERS = ["single", "multi", "equipped"]

DEFAULT_AGE_CLASS_EXCLUDE = ("5-12",)
