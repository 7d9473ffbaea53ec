"""Fixed schemas of the six stored tables, and the limits the registry enforces."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Storage limits of the registry and the history (characters, counted as code points).
USERNAME_MAX = 255
STATUS_MAX = 50
FULL_NAME_MAX = 255

# The only status value that makes an account tracked (exact, case-sensitive text).
ACTIVE = "active"


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _schema(
    ("id", LongType()),
    ("username", StringType()),
    ("status", StringType()),
    ("created_at", TimestampNTZType()),
)

SNAPSHOTS = _schema(
    ("id", LongType()),
    ("account_id", LongType()),
    ("follower_count", LongType()),
    ("profile_pic_url", StringType()),
    ("full_name", StringType()),
    ("biography", StringType()),
    ("checked_at", TimestampNTZType()),
)

RESPONSES = _schema(
    ("request_id", LongType()),
    ("sweep_id", LongType()),
    ("username", StringType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
    ("fetched_at", TimestampNTZType()),
)

SUBMISSIONS = _schema(
    ("submission_id", LongType()),
    ("submitted_at", TimestampNTZType()),
    ("payload", StringType()),
)

DELETE_REQUESTS = _schema(
    ("request_id", LongType()),
    ("username", StringType()),
    ("requested_at", TimestampNTZType()),
)

SWEEP_RUNS = _schema(
    ("sweep_id", LongType()),
    ("started_at", TimestampNTZType()),
    ("finished_at", TimestampNTZType()),
    ("trigger_kind", StringType()),
)

ACCOUNT_REQUESTS = _schema(
    ("submission_id", LongType()),
    ("position", IntegerType()),
    ("seq", LongType()),
    ("username", StringType()),
    ("status", StringType()),
    ("status_given", BooleanType()),
)

# History as the sweep stores it: the snapshot columns, the request that produced the
# row, and the observation date the folders are partitioned by.
STORED_HISTORY = StructType(
    [*SNAPSHOTS.fields, StructField("request_id", LongType(), True),
     StructField("checked_date", DateType(), True)]
)

# Stored table name -> schema.  Names are the file stems of the landed Parquet tables.
TABLES = {
    "accounts": ACCOUNTS,
    "profile_snapshots": SNAPSHOTS,
    "fetch_responses": RESPONSES,
    "account_submissions": SUBMISSIONS,
    "delete_requests": DELETE_REQUESTS,
    "sweep_runs": SWEEP_RUNS,
}

# Columns of the profile history without its id, as the sweep produces them.
PROFILE_FIELDS = ["follower_count", "profile_pic_url", "full_name", "biography"]
