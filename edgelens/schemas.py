"""Explicit schemas for every input and for the envelope JSON.

Nothing is inferred: readers pass these schemas so that a malformed file
cannot silently change a column's type, and so that day folders stay
strings instead of being guessed as integers.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One record read from the log topics.  (topic, kafka_partition,
# kafka_offset) identifies a record; rows sharing it are copies.
LOG_RECORD = StructType(
    [
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("kafka_time", TimestampType()),
        StructField("value", StringType()),
    ]
)

POSITION = ["topic", "kafka_partition", "kafka_offset"]

# The two members of the shipper's envelope that the engine reads.  They are
# parsed as VARIANT so that a member holding a number or an object can be
# told apart from a string member; ``_corrupt`` flags text that is not a
# complete JSON document.
ENVELOPE_DDL = "record array<struct<message: variant, host: variant>>, closed boolean, _corrupt string"
ENVELOPE_CORRUPT_FIELD = "_corrupt"

# Archived lines, stored as text in one folder per local day.
ARCHIVE_LINE = StructType(
    [
        StructField("value", StringType()),
        StructField("day", StringType()),
    ]
)

# Domain-to-customer table.
DOMAIN_OWNER = StructType(
    [
        StructField("domain", StringType()),
        StructField("owner_id", IntegerType()),
    ]
)

# Vendor IPv4 range table (dotted bounds, free-text labels).
IP_RANGE = StructType(
    [
        StructField("begin_ip", StringType()),
        StructField("end_ip", StringType()),
        StructField("location", StringType()),
        StructField("carrier", StringType()),
    ]
)

# Province and ISP vocabularies: label name to short code.
VOCABULARY = StructType(
    [
        StructField("name", StringType()),
        StructField("code", StringType()),
    ]
)
