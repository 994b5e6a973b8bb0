"""Readers and writers for the three bank inputs and the tables the jobs write.

Inputs are read by column name and cast explicitly afterwards, never by
position, so a file whose columns come in another order still loads right.
Parquet and CSV (with a header) are both accepted; the format follows the
path's extension unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the transfer log; the first two category columns are optional.
TRANSACTION_COLUMNS = [
    "from_acct",
    "from_acct_type",
    "to_acct",
    "to_acct_type",
    "txn_amt",
    "txn_date",
    "txn_time",
    "currency_type",
    "channel_type",
]
OPTIONAL_TRANSACTION_COLUMNS = {"from_acct_type", "currency_type"}

# Key column names accepted for the alert list, in order of preference.
ALERT_KEY_COLUMNS = ["acct", "alert_key"]
# Key column names accepted for the list to score (compared trimmed, lower-cased).
PREDICT_KEY_COLUMNS = ["acct", "acct_id"]


# Words that stand for a missing value in delivered CSV files.
MISSING_WORDS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                 "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "csv" if path.rstrip("/").lower().endswith(".csv") else "parquet"


def read_raw(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Scan one table as delivered: CSV columns all text, Parquet as typed.

    CSV fields may hold commas, doubled quotes and line breaks inside quotes, and
    keep the white space around them; words for a missing value become null. As
    a line break need not end a row, each CSV file is read by one task, so large
    deliveries should come as many files.
    """
    fmt = _format_of(path, fmt)
    if fmt == "csv":
        raw = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, escape='"')
        return raw.select(*[F.when(~F.col(f"`{c}`").isin(MISSING_WORDS), F.col(f"`{c}`")).alias(c)
                            for c in raw.columns])
    return spark.read.format(fmt).load(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def select_transactions(raw: DataFrame) -> DataFrame:
    """Pick the transfer columns by name; text stays text, the day becomes int.

    A missing optional category column becomes null (later read as unknown); a
    missing required column fails here with its name.
    """
    present = set(raw.columns)
    cols = []
    for name in TRANSACTION_COLUMNS:
        if name not in present:
            if name in OPTIONAL_TRANSACTION_COLUMNS:
                cols.append(F.lit(None).cast("string").alias(name))
                continue
            raise ValueError(f"transfer log has no column {name!r}")
        if name == "txn_date":
            cols.append(_day_number(raw, name).alias(name))
        else:
            cols.append(F.col(name).cast("string").alias(name))
    return raw.select(*cols)


def _day_number(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.col(name).cast("int")
    # Text such as '3' or '3.0': read through double, so '3.0' is day 3. A day
    # that is missing or not a number stops the job, as a corrupt log should.
    day = F.col(name).cast("string").try_cast("double")
    return F.when(day.isNull(), F.raise_error(F.lit(f"bad {name} value"))).otherwise(
        day.cast("int")
    )


def read_transactions(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Scan the transfer log and keep its columns by name (see select_transactions)."""
    return select_transactions(read_raw(spark, path, fmt))


def find_alert_key(columns: list[str]) -> str:
    """Alert list key column: exactly 'acct', else 'alert_key'; otherwise fail."""
    for name in ALERT_KEY_COLUMNS:
        if name in columns:
            return name
    raise ValueError("alert list has no key column (acct or alert_key)")


def find_predict_key(columns: list[str]) -> str:
    """First column whose trimmed, lower-cased name is 'acct' or 'acct_id'."""
    for name in columns:
        if name.strip().lower() in PREDICT_KEY_COLUMNS:
            return name
    raise ValueError("list to score has no key column (acct or acct_id)")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", sort_by: str | None = None) -> None:
    """Write (replacing) a table; CSV gets a header, ``sort_by`` orders the output.

    Sorting uses a range-partitioned global sort, so the ordered write stays
    parallel instead of funnelling through one task.
    """
    if sort_by is not None:
        df = df.orderBy(sort_by)
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Reload a table written by write_table; CSV columns are cast to ``schema``."""
    if fmt == "csv":
        df = spark.read.option("header", True).csv(path)
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
        return df
    return spark.read.format(fmt).load(path)


def import_delivery(spark: SparkSession, txn_path: str, alert_path: str, list_path: str, out_dir: str) -> None:
    """Load delivered CSV files into the three input tables under ``out_dir``.

    Columns are found by name and stay text, but for day numbers. Fails before
    writing anything if a list has no key column or the log lacks a column.
    """
    txns = read_transactions(spark, txn_path, "csv")
    alerts, listing = (read_raw(spark, path, "csv") for path in (alert_path, list_path))
    find_alert_key(alerts.columns)
    find_predict_key(listing.columns)
    if "event_date" in alerts.columns:
        alerts = alerts.withColumn("event_date", _day_number(alerts, "event_date"))
    for name, table in (("acct_transaction", txns), ("acct_alert", alerts), ("acct_predict", listing)):
        write_table(table, table_path(out_dir, name))


THRESHOLD_SCHEMA = T.StructType([T.StructField("best_threshold", T.DoubleType())])
DEFAULT_THRESHOLD = 0.5


def save_threshold(spark: SparkSession, threshold: float, path: str) -> None:
    """Store the decision threshold as one JSON document {"best_threshold": t}."""
    spark.createDataFrame([(float(threshold),)], THRESHOLD_SCHEMA).coalesce(1).write.mode(
        "overwrite"
    ).json(path)


def load_threshold(spark: SparkSession, path: str, default: float = DEFAULT_THRESHOLD) -> float:
    """Read a stored threshold; a missing file or key gives ``default``.

    The document may span several lines; one that cannot be parsed is an error.
    """
    try:
        rows = spark.read.schema(THRESHOLD_SCHEMA).json(
            path, multiLine=True, mode="FAILFAST").limit(1).collect()
    except Exception as exc:  # missing path
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return default
        raise
    if not rows or rows[0]["best_threshold"] is None:
        return default
    return float(rows[0]["best_threshold"])
