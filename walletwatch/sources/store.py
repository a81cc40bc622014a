"""The scored store: one row per transaction id, the first insert wins.

Raw inserts may repeat an id (a replayed micro-batch is stored again with a
later ``processed_at`` and ``inserted_at``). Readers resolve the store with a
per-id ``row_number`` ordered by insert time; Spark plans it with a partial
``WindowGroupLimit`` before the shuffle on ``transaction_id``, so repeats are
cut map-side and only the needed columns are read.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCORED_COLUMNS = [
    "transaction_id",
    "customer_id",
    "username",
    "email",
    "timestamp",
    "channel",
    "ip_country",
    "kyc_tier",
    "amount_src",
    "ip_risk_score",
    "account_age_days",
    "device_trust_score",
    "chargeback_history_count",
    "risk_score_internal",
    "txn_velocity_1h",
    "txn_velocity_24h",
    "corridor_risk",
    "is_fraud",
    "new_device_flag",
    "location_mismatch_flag",
    "prediction",
    "fraud_probability",
    "processed_at",
    "inserted_at",
]

FIRST_INSERT_ORDER = ("inserted_at", "processed_at")


def first_per_key(df: DataFrame, key: str | list[str], order: list) -> DataFrame:
    """Keep the first row per key by the given ordering (columns or names)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first_rank", F.row_number().over(w)).filter(F.col("_first_rank") == 1).drop("_first_rank")


def stored_rows(scored: DataFrame, tie_break: list[str] | None = None) -> DataFrame:
    """One row per transaction id: the earliest ``inserted_at``, then ``processed_at``.

    Rows still tied are copies of one insert, so any of them may be kept.
    Only the two time columns order the rows, so a query still reads just
    the columns it uses. ``tie_break`` names more columns (NULLs last) to
    make the pick deterministic when tied rows are not true copies.
    """
    order = [F.col(c).asc_nulls_last() for c in (*FIRST_INSERT_ORDER, *(tie_break or []))]
    return first_per_key(scored, "transaction_id", order)


def rebuild_scored_store(scored: DataFrame) -> DataFrame:
    """The store as it should be: every id once, all stored columns kept.

    Rows that tie on both times but differ are ordered by their other columns, so every run
    keeps the same one.
    """
    cols = [c for c in SCORED_COLUMNS if c in scored.columns]
    others = [c for c in cols if c not in ("transaction_id", *FIRST_INSERT_ORDER)]
    return stored_rows(scored, tie_break=others).select(*cols)


def batch_path(store_path: str, batch_id: int) -> str:
    return os.path.join(store_path, f"batch_id={int(batch_id)}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has been committed, not just begun."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def read_table_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_store(spark: SparkSession, store_path: str, columns: list[str] | None = None) -> DataFrame:
    """The stored rows of all batches, the earliest insert of an id taking the place of later ones."""
    df = rebuild_scored_store(spark.read.parquet(store_path))
    return df.select(*columns) if columns else df


def not_yet_stored(rows: DataFrame, store: DataFrame) -> DataFrame:
    """The rows whose id the store lacks, or holds only from a later insert."""
    known = store.select(*(F.col(c).alias(f"_known_{c}") for c in ("transaction_id", *FIRST_INSERT_ORDER)))
    order, known_order = (F.struct(*(prefix + c for c in FIRST_INSERT_ORDER)) for prefix in ("", "_known_"))
    return rows.join(known, F.col("transaction_id").eqNullSafe(F.col("_known_transaction_id")) & (known_order <= order), "left_anti")


def apply_batch(scored: DataFrame, store_path: str, batch_id: int) -> None:
    """Add one batch of scored rows to a store of batch folders.

    Ids that other batches have stored from an earlier insert are skipped, and the rest is written
    under the batch id, so applying a batch again, or after a write that broke off, gives the same
    store. Batches may come in any order: :func:`read_store` shows the earliest insert of each id.
    """
    rows = rebuild_scored_store(scored)
    store = read_table_if_present(scored.sparkSession, store_path)
    if store is not None:
        rows = not_yet_stored(rows, store.filter(F.col("batch_id") != F.lit(int(batch_id))))
    rows.write.mode("overwrite").parquet(batch_path(store_path, batch_id))


def write_rebuilt_store(store: DataFrame, path: str) -> DataFrame:
    """Write a rebuilt store partitioned by processing day, replacing only the days it holds.

    Dynamic partition overwrite makes a rerun over the same raw inserts
    rewrite the same folders, so applying it twice changes nothing.
    """
    spark = store.sparkSession
    dated = store.withColumn("processed_day", F.to_date(F.col("processed_at")))
    (
        dated.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("processed_day")
        .parquet(path)
    )
    # With its schema given, a store without rows can be read too.
    return spark.read.schema(dated.schema).parquet(path).drop("processed_day").select(*store.columns)


# Reference SQL (DuckDB) for the stored rows: every id once, first insert wins.
STORED_ROWS_SQL = """
stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY inserted_at, processed_at) AS rn
    FROM scored_txns
  ) WHERE rn = 1
)"""

REBUILD_SCORED_STORE_SQL = "WITH" + STORED_ROWS_SQL + "\nSELECT " + ", ".join(SCORED_COLUMNS) + " FROM stored"
