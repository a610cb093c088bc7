"""Explicit schemas for all inputs and stored tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(*specs: tuple[str, DataType]) -> StructType:
    """Build a schema from (space-separated column names, data type) pairs."""
    return StructType(
        [StructField(name, dtype) for names, dtype in specs for name in names.split()]
    )


# The 48 fields of a flow record, in summary CSV column order.
FLOW_FIELDS = build_schema(
    ("ts te", TIME),
    ("td", DOUBLE),
    ("sa da", TEXT),
    ("sp dp", INT),
    ("pr flg", TEXT),
    ("fwd stos", INT),
    ("ipkt ibyt opkt obyt in_if out_if sas das", LONG),
    ("smk dmk dtos dir", INT),
    ("nh nhb", TEXT),
    ("svln dvln", INT),
    ("ismc odmc idmc osmc", TEXT),
    ("mpls1 mpls2 mpls3 mpls4 mpls5 mpls6 mpls7 mpls8 mpls9 mpls10", TEXT),
    ("cl sl al", DOUBLE),
    ("ra eng", TEXT),
    ("exid", LONG),
    ("tr", TIME),
)

# The same fields with their CSV header names: the interface columns are `in` and `out`.
CSV_FIELDS = StructType(
    [
        StructField(field.name.removesuffix("_if"), field.dataType)
        for field in FLOW_FIELDS
    ]
)

ROUTER_DAY = ("router", "capture_day")
AS_PAIR = ("sas", "das")
CONNECTION = ("sa", "da", "sp", "dp", "pr")
COUNTERS = ("ipkt", "ibyt", "opkt", "obyt")

CAPTURE_FILE = build_schema(
    ("router folder", TEXT), ("capture_day", DATE), ("slot", TEXT)
)
FLOWS = StructType([*CAPTURE_FILE, *FLOW_FIELDS])
ARCHIVED_CAPTURES = StructType(
    [
        *CAPTURE_FILE,
        *build_schema(
            ("records checksum", LONG), ("delivered_at", TIME), ("batch", TEXT)
        ),
    ]
)
HISTORY = StructType([*(FLOWS[name] for name in ROUTER_DAY), *FLOW_FIELDS])
PAIR_SUMMARY = build_schema(("sas das ibyt obyt ipkt opkt", LONG))

LEDGER = build_schema(("file_name load_date", TEXT), ("rows_loaded", LONG))
SUMMARY_LINES = build_schema(
    ("file_name", TEXT), ("delivered_at", TIME), ("line_text", TEXT)
)
QUARANTINED_LINES = build_schema(("file_name reason line_text", TEXT))

REGISTRY_LINES = build_schema(
    ("line_no as_number", LONG), ("as_name country_code research_flag", TEXT)
)
REGISTRY = build_schema(
    ("as_number", LONG), ("as_name country_code research_flag label", TEXT)
)
REGISTRY_EXPORT = REGISTRY[:-1]

PINNED = build_schema(("pin_order", LONG), ("label", TEXT))
INTERFACE_FILTERS = build_schema(("router", TEXT), ("if_index", LONG))
CELLS = build_schema(("src_idx dst_idx", INT), ("src dst", TEXT), ("bytes", LONG))
