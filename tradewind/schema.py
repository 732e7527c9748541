"""Names, positions and types of the trade record fields.

A landed line holds ten ';'-separated fields.  Only four are read by the
reports (country, year, commodity, weight); the rest are carried as text.
Every field stays a string exactly as received: nothing is trimmed,
case-folded or parsed, except the weight, which reports convert to a
64-bit integer by the weight rule in :mod:`tradewind.functions.weight`.
"""

from pyspark.sql import types as T

# The ten fields of a well-formed line, in their positions 0..9.
FIELD_NAMES = [
    "country",
    "year",
    "comm_code",
    "commodity",
    "flow",
    "trade_usd",
    "weight_kg",
    "quantity_name",
    "quantity",
    "category",
]
N_FIELDS = len(FIELD_NAMES)

COUNTRY_POS = FIELD_NAMES.index("country")
YEAR_POS = FIELD_NAMES.index("year")
COMMODITY_POS = FIELD_NAMES.index("commodity")
WEIGHT_POS = FIELD_NAMES.index("weight_kg")

FIELD_SEPARATOR = ";"

# The header line some landing systems write at the top of a file.
DEFAULT_HEADER_LINE = (
    "country_or_area;year;comm_code;commodity;flow;trade_usd;weight_kg;"
    "quantity_name;quantity;category"
)

# The code of records that stand for all commodities of a country together.
ALL_COMMODITIES_CODE = "TOTAL"

# Report parameters used when the caller gives none.
DEFAULT_COUNTRY = "Brazil"
DEFAULT_YEAR = "2016"

# Column names of the report measures.
TRANSACTIONS = "transactions"
TOTAL_WEIGHT = "total_weight"

# Staged records: one row per record, every trade field a string.
TRADE_RECORDS_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in FIELD_NAMES]
    + [T.StructField("loaded_at", T.TimestampType(), False)]
)

# Landed lines: one row per delivered line of a landed file.
TRADE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

# The four columns the reports read, after parsing: the common "trades" shape.
TRADES_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType(), True),
        T.StructField("year", T.StringType(), True),
        T.StructField("commodity", T.StringType(), True),
        T.StructField("weight", T.LongType(), True),
    ]
)

# A line key: rows equal in these columns are copies of one delivered line.
LINE_KEY = ["source_file", "line_no"]

# Typed rows of the line loader.
LOADED_COLUMNS = (
    ["source_file", "line_no", "landed_at"]
    + [name if name != "weight_kg" else "weight" for name in FIELD_NAMES]
)
