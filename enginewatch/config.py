"""Constants that fix the meaning of the stored tables.

All of them are defaults: operators take them as parameters.
"""

# Window origin: 2025-01-01 00:00:00 UTC, in epoch seconds.  Window number k
# covers [origin + k * length, origin + (k + 1) * length).
WINDOW_ORIGIN_EPOCH = 1735689600

# Tumbling window length and per-engine lateness allowance, in seconds.
WINDOW_SECONDS = 10
LATENESS_SECONDS = 10

# Topics the consumer subscribes to by default.
DEFAULT_TOPICS = ("factory_001", "factory_002")

# Factory shown on the dashboard by default.
DEFAULT_FACTORY = "factory_001"

# The seven metrics of a reading, in wire order.
METRICS = (
    "temp_air",
    "temp_oil",
    "temp_exhaust",
    "vibration",
    "pressure_1",
    "pressure_2",
    "rpm",
)

# Identifier columns of the stored tables are varchar(15) NOT NULL.
MAX_ID_LENGTH = 15

# Vibration alarm level.
VIBRATION_ALARM = 5.0

# Reading fields in wire order; the order is part of the signed text.
READING_FIELDS = ("factory_id", "engine_id", "timestamp") + METRICS

# Columns that define arrival order of broker messages.
ARRIVAL_ORDER = ("msg_timestamp", "topic", "partition", "offset")
