"""Small hand-built crash feeds with odd rows; every value is made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.schema import RAW_COLUMNS

# Twelve raw rows over the 16 kept columns (the 13 dropped ones are absent on purpose):
# an exact duplicate, a time in New York's daylight-saving gap, a decimal ZIP with a
# padded street, one id on two dates with an ISO date and a leading-zero ZIP, then
# rows that cleaning must drop: empty borough, blank ZIP, impossible date, impossible
# time, non-numeric count and empty street.
EDGE_HEADER = [
    "CRASH DATE", "CRASH TIME", "BOROUGH", "ZIP CODE", "ON STREET NAME",
    "NUMBER OF PERSONS INJURED", "NUMBER OF PERSONS KILLED", "NUMBER OF PEDESTRIANS INJURED",
    "NUMBER OF PEDESTRIANS KILLED", "NUMBER OF CYCLIST INJURED", "NUMBER OF CYCLIST KILLED",
    "NUMBER OF MOTORIST INJURED", "NUMBER OF MOTORIST KILLED", "CONTRIBUTING FACTOR VEHICLE 1",
    "COLLISION_ID", "VEHICLE TYPE CODE 1",
]
EDGE_ROWS = [
    ("09/11/2021", "2:39", "BROOKLYN", "11208", "1 AVENUE", "2", "0", "0", "0", "0", "0", "2", "0", "Unsafe Speed", "1", "Sedan"),
    ("09/11/2021", "2:39", "BROOKLYN", "11208", "1 AVENUE", "2", "0", "0", "0", "0", "0", "2", "0", "Unsafe Speed", "1", "Sedan"),
    ("03/14/2021", "2:30", "STATEN ISLAND", "10301", "BAY STREET, NORTH", "0", "1", "0", "1", "0", "0", "0", "0", "Glare", "2", "Taxi"),
    ("12/31/2021", "23:59", "BROOKLYN", "11208.0", "1 AVENUE  ", "1", "0", "0", "0", "1", "0", "0", "0", "Unspecified", "3", "Bike"),
    ("2022-01-01", "00:00:00", "QUEENS", "07030", "2 AVENUE", "0", "0", "0", "0", "0", "0", "0", "0", "Unspecified", "4", "TAXI"),
    ("01/02/2022", "8:00", "QUEENS", "11354", "2 AVENUE", "0", "0", "0", "0", "0", "0", "0", "0", "Distraction", "4", "Sedan"),
    ("01/03/2022", "9:00", "", "11354", "2 AVENUE", "0", "0", "0", "0", "0", "0", "0", "0", "Glare", "5", "Sedan"),
    ("01/03/2022", "9:00", "BRONX", "     ", "3 AVENUE", "0", "0", "0", "0", "0", "0", "0", "0", "Glare", "6", "Sedan"),
    ("02/30/2022", "9:00", "BRONX", "10451", "3 AVENUE", "0", "0", "0", "0", "0", "0", "0", "0", "Glare", "7", "Sedan"),
    ("01/03/2022", "25:00", "BRONX", "10451", "3 AVENUE", "0", "0", "0", "0", "0", "0", "0", "0", "Glare", "8", "Sedan"),
    ("01/03/2022", "9:00", "BRONX", "10451", "3 AVENUE", "two", "0", "0", "0", "0", "0", "0", "0", "Glare", "9", "Sedan"),
    ("01/03/2022", "9:00", "BRONX", "10451", "", "0", "0", "0", "0", "0", "0", "0", "0", "Glare", "10", "Sedan"),
]


def edge_feed(spark: SparkSession) -> DataFrame:
    """The twelve edge rows as an all-text frame under the feed's original headers."""
    return spark.createDataFrame(EDGE_ROWS, schema=", ".join(f"`{h}` string" for h in EDGE_HEADER))


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A typed raw feed (29 columns) from partial dicts; missing values are null."""
    types = {c: ("bigint" if c == "collision_id" or c.startswith("number_of") else "string") for c in RAW_COLUMNS}
    schema = ", ".join(f"{c} {t}" for c, t in types.items())
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], schema=schema)


def crash(collision_id: int, date: str = "01/15/2020", time: str = "8:30", borough: str = "BROOKLYN",
          zip_code: str = "11207", street: str = "1 AVENUE", injured: int = 0, killed: int = 0,
          factor: str = "Unspecified", vehicle: str = "Sedan", **extra) -> dict:
    """One complete raw crash row as a dict."""
    row = {
        "collision_id": collision_id, "crash_date": date, "crash_time": time, "borough": borough,
        "zip_code": zip_code, "on_street_name": street, "number_of_persons_injured": injured,
        "number_of_persons_killed": killed, "number_of_pedestrians_injured": 0,
        "number_of_pedestrians_killed": killed, "number_of_cyclist_injured": 0, "number_of_cyclist_killed": 0,
        "number_of_motorist_injured": injured, "number_of_motorist_killed": 0,
        "contributing_factor_vehicle_1": factor, "vehicle_type_code_1": vehicle,
    }
    row.update(extra)
    return row
