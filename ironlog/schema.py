"""Column lists and types of the results tables."""

from __future__ import annotations

# The raw results columns in their usual export order, with their types.  Text
# that looks numeric (AgeClass, WeightClassKg, Place) stays text; Date is text in
# the raw table and a date once cleaned.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("Name", "string"), ("Sex", "string"), ("Event", "string"), ("Equipment", "string"),
    ("Age", "double"), ("AgeClass", "string"), ("BodyweightKg", "double"),
    ("WeightClassKg", "string"),
    ("Squat1Kg", "double"), ("Squat2Kg", "double"), ("Squat3Kg", "double"),
    ("Best3SquatKg", "double"),
    ("Bench1Kg", "double"), ("Bench2Kg", "double"), ("Bench3Kg", "double"),
    ("Best3BenchKg", "double"),
    ("Deadlift1Kg", "double"), ("Deadlift2Kg", "double"), ("Deadlift3Kg", "double"),
    ("Best3DeadliftKg", "double"),
    ("TotalKg", "double"), ("Place", "string"),
    ("Dots", "double"), ("Wilks", "double"), ("Glossbrenner", "double"), ("Goodlift", "double"),
    ("Tested", "string"), ("Country", "string"), ("Federation", "string"),
    ("ParentFederation", "string"), ("Date", "string"),
    ("MeetCountry", "string"), ("MeetState", "string"), ("MeetTown", "string"),
    ("MeetName", "string"),
]

RAW_NAMES = [name for name, _ in RAW_COLUMNS]

LIFTS = ["Best3SquatKg", "Best3BenchKg", "Best3DeadliftKg"]
LIFTS_AND_TOTAL = LIFTS + ["TotalKg"]
ATTEMPTS = {
    "squat": ["Squat1Kg", "Squat2Kg", "Squat3Kg"],
    "bench": ["Bench1Kg", "Bench2Kg", "Bench3Kg"],
    "deadlift": ["Deadlift1Kg", "Deadlift2Kg", "Deadlift3Kg"],
}
SCORES = ["Dots", "Wilks", "Glossbrenner", "Goodlift"]

# Columns the dashboard's working set keeps, in the order it presents them.
ANALYSIS_COLUMNS = [
    "row_id", "NameNormalized", "Sex", "Equipment", "Country", "Year", "Date", "AgeClass",
    "WeightClass", "BodyweightKg", "Federation", "Best3SquatKg", "Best3BenchKg",
    "Best3DeadliftKg", "TotalKg", "Wilks", "Dots", "Glossbrenner", "Goodlift",
    "Squat1Kg", "Squat2Kg", "Squat3Kg", "Bench1Kg", "Bench2Kg", "Bench3Kg",
    "Deadlift1Kg", "Deadlift2Kg", "Deadlift3Kg",
]

# Key columns a raw table is expected to carry, checked by the completeness report.
EXPECTED_KEY_COLUMNS = [
    "Name", "Sex", "Equipment", "Age", "BodyweightKg", "WeightClassKg", "Best3SquatKg",
    "Best3BenchKg", "Best3DeadliftKg", "TotalKg", "Country", "Federation", "Date", "Dots",
    "Wilks",
]

MEET_KEYS = ["MeetName", "MeetTown", "MeetState", "MeetCountry", "Date"]
FEDERATION_KEYS = ["Federation", "ParentFederation"]
ATHLETE_KEYS = ["NameNormalized", "Sex", "Age", "AgeClass", "AgeGroup", "AgeGroupDetailed",
                "BodyweightKg", "WeightClass"]
FACT_COLUMNS = ["Event", "Equipment", "Tested", "Best3SquatKg", "Best3BenchKg",
                "Best3DeadliftKg", "TotalKg", "Dots", "Wilks", "Glossbrenner", "Goodlift",
                "Year", "Decade", "RelativeStrength", "Place"]
