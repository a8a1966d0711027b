"""Explicit input schemas. Schema inference is never used."""

# The fields that follow the timestamp in a position report, in log file order.
REPORT_FIELDS = {
    "station": "int",
    "mmsi": "bigint",
    "longitude": "double",
    "latitude": "double",
    "speedoverground": "double",
    "courseoverground": "double",
    "heading": "int",
    "status": "int",
}
REPORT_COLUMNS = ("report_time", *REPORT_FIELDS)
POSITION_COLUMNS = ("day", *REPORT_FIELDS)

REPORTS_SCHEMA = ", ".join(
    [
        "report_time timestamp_ntz",
        *(f"{name} {data_type}" for name, data_type in REPORT_FIELDS.items()),
    ]
)
ASSIGNMENTS_SCHEMA = "doc_id string, category string"
POSTINGS_SCHEMA = "doc_id string, term_id string, weight double"
LINES_SCHEMA = "src_file string, line_no bigint, line string"
