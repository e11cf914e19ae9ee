"""Headed CSV files: the score hand-off table, transaction exports and an inferred-type view.

Writers never overwrite: each targets a new folder and fails if it exists.
Readers declare their schema, so nothing is inferred except in
:func:`scan_csv`, which exists to expose an unknown export for profiling.
Quoting is RFC 4180 (inner quotes doubled) on both sides, and surrounding
whitespace is kept so text round-trips exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.sources.csv_lines import DATE_PATTERN, INTEGER_PATTERN, TIME_PATTERN

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}

SCORE_TABLE_SCHEMA = "amt double, is_fraud int, score double"

TRANSACTION_EXPORT_SCHEMA = "row_id bigint, " + ", ".join(
    f"`{c}` {schema.EXPORT_TYPES[c]}" for c in schema.EXPORT_COLUMNS)


def write_score_table(scores: DataFrame, path: str) -> None:
    """Write amt, is_fraud, score as headed CSV, without any index column."""
    scores.select("amt", "is_fraud", "score").write.options(**_COMMON).mode("errorifexists").csv(path)


def read_score_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**_COMMON, mode="FAILFAST").schema(SCORE_TABLE_SCHEMA).csv(path)


def write_transactions_csv(current: DataFrame, path: str) -> None:
    """Row key first under an empty header name, then the 22 export columns."""
    out = current.select(F.col("txn_id").alias(""), *schema.EXPORT_COLUMNS)
    out.write.options(**_COMMON).mode("errorifexists").csv(path)


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Strict read of transaction exports: fixed schema, and any malformed line fails the job."""
    return (spark.read.options(**_COMMON, mode="FAILFAST", enforceSchema="true")
            .schema(TRANSACTION_EXPORT_SCHEMA).csv(path))


# Types a column may get, from narrow to wide, and how their values are written.
INFERRED = {"int": INTEGER_PATTERN, "bigint": INTEGER_PATTERN, "double": r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$",
            "date": DATE_PATTERN, "timestamp_ntz": TIME_PATTERN, "boolean": r"^(?i:true|false)$"}


def narrowest_types(texts: DataFrame) -> dict[str, str]:
    """For each text column, the first type in INFERRED that fits all its values, else string.

    Each value gives the set of types it fits, as bits, and one aggregate over
    all columns keeps what their values have in common.  Null fits every type;
    a column of nothing but nulls is a string.
    """
    every = (1 << len(INFERRED)) - 1

    def fits(value):
        bits = [F.when(value.rlike(pattern) & value.try_cast(kind).isNotNull(), 1 << i).otherwise(0)
                for i, (kind, pattern) in enumerate(INFERRED.items())]
        return F.when(value.isNull(), every).otherwise(sum(bits[1:], bits[0]))

    names = [name for name, kind in texts.dtypes if kind == "string"]
    if not names:
        return {}
    common = texts.agg(*[F.bit_and(fits(F.col(f"`{name}`"))).alias(f"c{i}") for i, name in enumerate(names)]).first()
    return {name: "string" if bits in (None, 0, every) else list(INFERRED)[(bits & -bits).bit_length() - 1]
            for name, bits in zip(names, common)}


def scan_csv(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """Expose a headed CSV with column types inferred from the data, as a replaceable view.

    An empty first header becomes ``row_id``.
    """
    texts = spark.read.options(**_COMMON).csv(path)
    first = texts.columns[0]
    if first in ("", "_c0"):
        texts = texts.withColumnRenamed(first, "row_id")
    types = narrowest_types(texts)
    df = texts.select(*[F.col(f"`{name}`").cast(types.get(name, kind)).alias(name) for name, kind in texts.dtypes])
    if view:
        df.createOrReplaceTempView(view)
    return df


def write_threshold_table(sweep: DataFrame, path: str) -> None:
    """Write the 19-row sweep as one headed CSV in threshold order; money headers end in ``_$``.

    The table has one row per grid threshold, so a single output file is
    safe whatever the data size.
    """
    renamed = sweep.select(*[F.col(c).alias(c[:-4] + "_$") if c.endswith("_usd") else F.col(c)
                             for c in sweep.columns])
    (renamed.repartition(1).sortWithinPartitions("threshold")
     .write.options(**_COMMON).mode("errorifexists").csv(path))
