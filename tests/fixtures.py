"""Small hand-built inputs with known answers."""

from pyspark.sql import SparkSession

TXN_COLUMNS = ["from_acct", "to_acct", "from_acct_type", "to_acct_type", "txn_amt", "txn_date",
               "txn_time", "currency_type", "channel_type"]

# Six transfers covering a self-transfer (A->A), a span across midnight, a bad
# amount and time, a null sender, the 06:00/22:00 night edges and 'UNK'/'-1'.
GOLDEN_TXNS = [
    ("A", "B", "01", "01", "100", 1, "23:00:00", "TWD", "web"),
    ("A", "C", "01", "UNK", "300", 2, "01:00:00", "TWD", "UNK"),
    ("B", "A", "01", "01", "200", 2, "06:00:00", "USD", "atm"),
    ("A", "A", "01", "01", "50", 2, "22:00:00", "TWD", "web"),
    ("B", "D", "01", None, "bad", 5, "bad", None, None),
    (None, "B", "02", "01", "60", 3, "05:59:59", "TWD", "-1"),
]

SCHEMA = ("from_acct string, to_acct string, from_acct_type string, to_acct_type string, "
          "txn_amt string, txn_date int, txn_time string, currency_type string, "
          "channel_type string")


def golden_transactions(spark: SparkSession):
    return spark.createDataFrame(GOLDEN_TXNS, SCHEMA)


# Scored rows (alert_flag, probability) with a worked threshold sweep.
SCORED = [(1, 0.90), (1, 0.62), (1, 0.40), (0, 0.55), (0, 0.30), (0, 0.10)]
