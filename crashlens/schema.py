"""Column lists of the crash feed and of every table built from it.

The raw feed has 29 columns.  Cleaning keeps 16 of them under shorter names and
adds a timestamp; staging adds a surrogate key.  Generic operators take column
names as arguments; the crash-specific lists live here.
"""

from __future__ import annotations


def normalized_name(header: str) -> str:
    """Feed header to column name: trimmed, lower case, spaces as underscores (``CRASH DATE`` -> ``crash_date``)."""
    return header.strip().lower().replace(" ", "_")


# Raw feed columns, in the feed's order, as lower-case names with spaces turned into
# underscores.  Integer columns are typed bigint; everything else is text.
RAW_COLUMNS = [
    "collision_id",
    "crash_date",
    "crash_time",
    "borough",
    "zip_code",
    "latitude",
    "longitude",
    "location",
    "on_street_name",
    "cross_street_name",
    "off_street_name",
    "number_of_persons_injured",
    "number_of_persons_killed",
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
    "contributing_factor_vehicle_1",
    "contributing_factor_vehicle_2",
    "contributing_factor_vehicle_3",
    "contributing_factor_vehicle_4",
    "contributing_factor_vehicle_5",
    "vehicle_type_code_1",
    "vehicle_type_code_2",
    "vehicle_type_code_3",
    "vehicle_type_code_4",
    "vehicle_type_code_5",
]

RAW_COUNT_COLUMNS = [
    "number_of_persons_injured",
    "number_of_persons_killed",
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
]

# Declared types of the raw feed: 64-bit crash number and counts, a date, a time of
# day kept as HH:mm:ss text, and text for the rest.
RAW_TYPES = {
    name: (
        "bigint"
        if name == "collision_id" or name in RAW_COUNT_COLUMNS
        else "date"
        if name == "crash_date"
        else "time"
        if name == "crash_time"
        else "string"
    )
    for name in RAW_COLUMNS
}

# The 13 raw columns that cleaning drops: coordinates, cross and off street, and the
# factors and vehicle types of vehicles 2 to 5.
DROPPED_COLUMNS = [
    "latitude",
    "longitude",
    "location",
    "cross_street_name",
    "off_street_name",
    "contributing_factor_vehicle_2",
    "contributing_factor_vehicle_3",
    "contributing_factor_vehicle_4",
    "contributing_factor_vehicle_5",
    "vehicle_type_code_2",
    "vehicle_type_code_3",
    "vehicle_type_code_4",
    "vehicle_type_code_5",
]

# Renames from raw names to cleaned names (note cyclist -> cyclists, motorist -> motorists).
RENAMES = {
    "on_street_name": "street_name",
    "number_of_persons_injured": "persons_injured",
    "number_of_persons_killed": "persons_killed",
    "number_of_pedestrians_injured": "pedestrians_injured",
    "number_of_pedestrians_killed": "pedestrians_killed",
    "number_of_cyclist_injured": "cyclists_injured",
    "number_of_cyclist_killed": "cyclists_killed",
    "number_of_motorist_injured": "motorists_injured",
    "number_of_motorist_killed": "motorists_killed",
    "contributing_factor_vehicle_1": "contributing_factor",
    "vehicle_type_code_1": "vehicle_type",
}

# The eight harm measures.
MEASURES = [
    "persons_injured",
    "persons_killed",
    "pedestrians_injured",
    "pedestrians_killed",
    "cyclists_injured",
    "cyclists_killed",
    "motorists_injured",
    "motorists_killed",
]

TEXT_COLUMNS = ["borough", "street_name", "contributing_factor", "vehicle_type"]

# The cleaned crash table, in column order, with Spark types.
CLEANED_SCHEMA = [
    ("crash_date", "date"),
    ("crash_time", "string"),
    ("borough", "string"),
    ("zip_code", "int"),
    ("street_name", "string"),
    *[(m, "int") for m in MEASURES],
    ("contributing_factor", "string"),
    ("collision_id", "bigint"),
    ("vehicle_type", "string"),
    ("crash_timestamp", "timestamp_ntz"),
]
CLEANED_COLUMNS = [name for name, _ in CLEANED_SCHEMA]
CLEANED_DDL = ", ".join(f"{n} {t}" for n, t in CLEANED_SCHEMA)

# The staging view, in column order.
STAGED_COLUMNS = [
    "collision_key",
    "collision_id",
    "zip_code",
    "borough",
    "street_name",
    "crash_timestamp",
    "crash_date",
    "crash_time",
    *MEASURES,
    "contributing_factor",
    "vehicle_type",
]

FACT_KEYS = ["collision_id", "crash_date", "crash_time", "crash_timestamp"]
FACT_COLUMNS = FACT_KEYS + [f"total_{m}" for m in MEASURES]
LOCATION_COLUMNS = ["zip_code", "borough", "street_name"]

# Model names of the star schema, in build order.
STAGING = "staging_accidents"
FACT = "accidents_fact"
LOCATION_DIM = "location_dim"
FACTOR_DIM = "contributing_factors_dim"
VEHICLE_DIM = "vehicle_types_dim"
MODELS = [STAGING, FACT, LOCATION_DIM, FACTOR_DIM, VEHICLE_DIM]

# Models whose collision_id is tested for uniqueness.
UNIQUE_ID_MODELS = [FACT, FACTOR_DIM, VEHICLE_DIM]

# Partition column of the warehouse table.
MONTH_COLUMN = "crash_month"

# Optional second partition column of merge-maintained tables: a hash bucket of collision_id.
ID_BUCKET_COLUMN = "id_bucket"
