"""Column lists, split boundary, model names and decision constants."""

from pyspark.sql import functions as F

# Columns of the ingest log, in stored order.
CARD_TXN_COLUMNS = [
    "txn_id", "trans_date_trans_time", "cc_num", "merchant", "category", "amt",
    "first", "last", "gender", "street", "city", "state", "zip", "lat", "long",
    "city_pop", "job", "dob", "trans_num", "unix_time", "merch_lat", "merch_long",
    "is_fraud", "ingested_at",
]

# The 22 columns of a transaction export, after the unnamed row key.
EXPORT_COLUMNS = CARD_TXN_COLUMNS[1:23]

# Spark SQL types of the export columns.
EXPORT_TYPES = {
    "trans_date_trans_time": "timestamp_ntz", "cc_num": "bigint", "merchant": "string",
    "category": "string", "amt": "double", "first": "string", "last": "string",
    "gender": "string", "street": "string", "city": "string", "state": "string",
    "zip": "int", "lat": "double", "long": "double", "city_pop": "bigint", "job": "string",
    "dob": "date", "trans_num": "string", "unix_time": "bigint", "merch_lat": "double",
    "merch_long": "double", "is_fraud": "int",
}

# Holder fields that repeat on every row of a card.
HOLDER_PROFILE_COLUMNS = [
    "first", "last", "gender", "street", "city", "state", "zip", "lat", "long", "job", "dob",
]

# First wall-clock instant of the out-of-time test period.
TEST_START = "2020-06-21 00:00:00"

# Deployed scoring models.
CHAMPION_MODEL = "lr_balanced_v3"
SHADOW_MODEL = "gbt_shadow_v1"

# Threshold grid: t = i / GRID_DENOMINATOR for i = 1 .. GRID_DENOMINATOR - 1 (0.05 .. 0.95).
GRID_DENOMINATOR = 20

# Default dollars per false alarm and the default decision threshold.
DEFAULT_FP_COST = 15.0
DEFAULT_THRESHOLD = 0.5

# Features that feed the model, before the category indicators.
NUMERIC_FEATURES = [
    "log_amt", "hour", "is_night", "day_of_week", "dist_km", "age", "log_city_pop",
]

# Columns that must be present for a labelled row to enter training or scoring.
MODEL_REQUIRED = ["amt", "dob", "city_pop", "merch_lat", "merch_long"]


def test_start():
    """The split boundary as a zone-less timestamp literal."""
    return F.expr(f"TIMESTAMP_NTZ '{TEST_START}'")


def is_train(ts="trans_date_trans_time"):
    return F.col(ts) < test_start()


def is_test(ts="trans_date_trans_time"):
    return F.col(ts) >= test_start()


def split_label(ts="trans_date_trans_time"):
    return F.when(is_train(ts), F.lit("train")).otherwise(F.lit("test"))
