"""Column roles and constants shared by the sample, scoring and training jobs."""

from __future__ import annotations

# Missing numeric values are stored as this sentinel after the fill step.
SENTINEL = -999

# Length of a padded behaviour history; 0 is the padding id.
HISTORY_LENGTH = 20

# Declared types of the impression table, as Spark simple type names.
IMPRESSION_TYPES = {
    "trace_id": "string",
    "dt": "string",
    "ts": "timestamp",
    "passenger_id": "bigint",
    "label": "bigint",
    "item_id": "bigint",
    "cate_id": "bigint",
    "poi": "string",
    "day_of_week": "string",
    "age_level": "string",
    "gender": "bigint",
    "order_cnt": "bigint",
    "amount": "double",
    "coupon_rate": "double",
    "city_tier": "double",
    "hist_items": "string",
    "hist_cates": "string",
    "neg_items": "string",
    "neg_cates": "string",
}

# The columns a sample job requests from the impression table.
SAMPLE_COLUMNS = [
    "trace_id", "dt", "label", "passenger_id", "item_id", "cate_id", "poi",
    "day_of_week", "age_level", "gender", "order_cnt", "amount", "coupon_rate",
    "city_tier", "hist_items", "hist_cates", "neg_items", "neg_cates",
]

NUMERIC_COLUMNS = ["passenger_id", "item_id", "cate_id", "gender", "order_cnt",
                   "amount", "coupon_rate", "city_tier"]
CONTINUOUS = ["amount", "coupon_rate", "city_tier"]
CATEGORICAL = ["age_level", "day_of_week", "poi", "gender", "order_cnt", "cate_id"]
HISTORIES = ["hist_items", "hist_cates", "neg_items", "neg_cates"]
QUANTILE_FEATURES = ["amount", "coupon_rate"]

# Date partitions of the default training and test ranges (inclusive, yyyyMMdd).
TRAIN_DATES = ("20191004", "20191014")
TEST_DATES = ("20191015", "20191017")

# Quantile bucketing of the sequence samples.
QUANTILE_BUCKETS = 20
QUANTILE_RELATIVE_ERROR = 0.01

# Hash bucket counts used by the sample and model jobs.
ID_HASH_BUCKETS = 1_000_000
CROSS_HASH_BUCKETS = 100
WIDE_CROSS_BUCKETS = 5_000
DAY_OF_WEEK_BUCKETS = 7
POI_HASH_BUCKETS = 1_000

# Fixed value lists of the wide model's categorical columns.
AGE_LEVELS = ["-999.0", "1.0", "2.0", "3.0", "4.0", "5.0", "6.0"]
GENDERS = [-1, 1]
ORDER_COUNTS = list(range(20))

# Training batch size shared by all models.
BATCH_SIZE = 1024
