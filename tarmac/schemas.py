"""Column names, schemas and value domains of the flight data.

Everything that names a column or a constant lives here, so operators take
these as defaults and callers can pass their own.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen record fields of a landed line, in file order.
RECORD_FIELDS: list[str] = [
    "passenger_id",
    "first_name",
    "last_name",
    "gender",
    "age",
    "nationality",
    "airport_name",
    "country_code",
    "country_name",
    "airport_continent",
    "continents",
    "departure_date",
    "arrival_airport",
    "pilot_name",
    "flight_status",
]

# CSV header of each record field, as written in the landing files and used as
# the keys of topic messages.
CSV_HEADERS: dict[str, str] = {
    "passenger_id": "Passenger ID",
    "first_name": "First Name",
    "last_name": "Last Name",
    "gender": "Gender",
    "age": "Age",
    "nationality": "Nationality",
    "airport_name": "Airport Name",
    "country_code": "Airport Country Code",
    "country_name": "Country Name",
    "airport_continent": "Airport Continent",
    "continents": "Continents",
    "departure_date": "Departure Date",
    "arrival_airport": "Arrival Airport",
    "pilot_name": "Pilot Name",
    "flight_status": "Flight Status",
}
HEADER_TO_FIELD: dict[str, str] = {h: f for f, h in CSV_HEADERS.items()}

# Lineage columns of the line table; not part of a record.
LINEAGE_FIELDS: list[str] = ["seq", "source_file"]
BRONZE_COLUMNS: list[str] = LINEAGE_FIELDS + RECORD_FIELDS

JOIN_KEY = "country_code"
LOOKUP_KEY = "country"

# Silver: the join key first, the other record fields, then the lookup columns.
SILVER_COLUMNS: list[str] = (
    [JOIN_KEY] + [f for f in RECORD_FIELDS if f != JOIN_KEY] + ["latitude", "longitude", "name"]
)

# The three flight statuses the dashboards count, in display order.
STATUS_DOMAIN: list[str] = ["On Time", "Cancelled", "Delayed"]
UNKNOWN_STATUS = "Unknown"

# Landing-file selection: a wanted file's base name contains this marker, ends
# with this suffix and does not contain the exclusion (a previous output).
WANTED_MARKER = "Airline"
WANTED_SUFFIX = ".csv"
EXCLUDED_MARKER = "Raw"
# The main dataset file lands a second time on purpose, so that the cleaning
# stage has known duplicates to remove.
DUPLICATED_FILE = "Airline Dataset.csv"

# Null-like words a pandas CSV reader turns into missing values by default.
PANDAS_NULL_TOKENS: list[str] = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("name", T.StringType(), True),
    ]
)

# Columns of Spark's Kafka source; the offline file topic uses the same ones.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
TOPIC = "air_travel"

INGEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("content_type", T.StringType(), True),
        T.StructField("idempotency_key", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# Answers of the serving feed to its readers: the rows after one request id, up to another.
READS_SCHEMA = T.StructType(
    [
        T.StructField("read_id", T.LongType(), True),
        T.StructField("reader", T.StringType(), True),
        T.StructField("after_id", T.LongType(), True),
        T.StructField("upto_id", T.LongType(), True),
        T.StructField("read_at", T.TimestampType(), True),
    ]
)

# Topic message key -> enriched event field, for the five fields the stream uses.
EVENT_FIELDS: dict[str, str] = {
    "Passenger ID": "Passenger_ID",
    "First Name": "First_Name",
    "Last Name": "Last_Name",
    "Airport Country Code": "Country_Code",
    "Flight Status": "Flight_Status",
}
PAYLOAD_TEXT_FIELDS: list[str] = list(EVENT_FIELDS.values())
PAYLOAD_FIELDS: list[str] = PAYLOAD_TEXT_FIELDS + ["Latitude", "Longitude"]

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in PAYLOAD_TEXT_FIELDS]
    + [T.StructField("Latitude", T.DoubleType(), True), T.StructField("Longitude", T.DoubleType(), True)]
)

# Map marker colour per status; anything else is blue.
MARKER_COLORS: dict[str, str] = {"Delayed": "orange", "Cancelled": "red", "On Time": "green"}
MARKER_DEFAULT_COLOR = "blue"
# Status list colour per status; anything else is green.
LIST_COLORS: dict[str, str] = {"Delayed": "red", "Cancelled": "orange"}
LIST_DEFAULT_COLOR = "green"


def all_string_schema(columns: list[str]) -> T.StructType:
    """A schema of nullable strings, one per column, in the given order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
