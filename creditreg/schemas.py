"""Fixed schemas of the register: feed tables, lake tables and area layouts.

Column order of the three areas is part of the published file format and
never inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

AREAS = ("consultation", "inscription", "radiation")

# Expected header of each area's daily CSV file, in file order.
AREA_COLUMNS = {
    "consultation": ["cle_bdf", "date_consultation", "statut_ficp", "date_surveillance", "date_inscription"],
    "inscription": ["cle_bdf", "statut_ficp", "type_incident", "date_surveillance", "date_inscription"],
    "radiation": ["cle_bdf", "date_inscription", "date_radiation", "type_incident"],
}

DATE_COLUMNS = {"date_consultation", "date_surveillance", "date_inscription", "date_radiation"}

# Register vocabulary (statuses and incident types), case-sensitive.
INSCRIT = "INSCRIT"
SURVEILLANCE = "SURVEILLANCE"
NON_INSCRIT = "NON_INSCRIT"
PAIEMENT = "PAIEMENT"
SURENDETTEMENT = "SURENDETTEMENT"

# Union of all area columns: the shape of "register rows" with their area.
REGISTER_ROW_COLUMNS = [
    "area", "cle_bdf", "statut_ficp", "type_incident", "date_consultation",
    "date_surveillance", "date_inscription", "date_radiation",
]

LAKE_ROW_COLUMNS = [
    "root", "file_name", "file_date", "cle_bdf", "statut_ficp", "type_incident",
    "date_consultation", "date_surveillance", "date_inscription", "date_radiation",
]

INCIDENTS_SCHEMA = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("cle_bdf", T.StringType()),
    T.StructField("date_incident", T.DateType()),
    T.StructField("type_incident", T.StringType()),
    T.StructField("declarant", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("cle_bdf", T.StringType()),
    T.StructField("date_consultation", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
])

LAKE_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("root", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("modified_at", T.TimestampType()),
])

LAKES_SCHEMA = T.StructType([
    T.StructField("root", T.StringType()),
    T.StructField("rule_set", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("owner", T.StringType()),
])

RULE_SETS_SCHEMA = T.StructType([
    T.StructField("rule_set", T.StringType()),
    T.StructField("payment_delay_min", T.IntegerType()),
    T.StructField("payment_delay_max", T.IntegerType()),
    T.StructField("radiation_share", T.DoubleType()),
    T.StructField("radiation_delay_min", T.IntegerType()),
    T.StructField("radiation_delay_max", T.IntegerType()),
    T.StructField("byte_order", T.StringType()),
    T.StructField("daily_events", T.IntegerType()),
    T.StructField("direct_share", T.DoubleType()),
    T.StructField("daily_consultations", T.IntegerType()),
    T.StructField("known_share", T.DoubleType()),
    T.StructField("line_ending", T.StringType()),
])

AREA_COLUMNS_SCHEMA = T.StructType([
    T.StructField("area", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("nullable", T.BooleanType()),
])

TABLE_SCHEMAS = {
    "incidents": INCIDENTS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "lake_files": LAKE_FILES_SCHEMA,
    "lakes": LAKES_SCHEMA,
    "rule_sets": RULE_SETS_SCHEMA,
    "area_columns": AREA_COLUMNS_SCHEMA,
}
