"""Loading the scored store batch by batch."""

from pyspark.sql import functions as F

from walletwatch.sources.store import apply_batch, batch_path, read_store, rebuild_scored_store

ROWS = [("a", 1.0, 1), ("b", 2.0, 2), ("b", 9.0, 3), ("a", 9.0, 11), ("c", 3.0, 12), (None, 4.0, 13), (None, 9.0, 21), ("c", 9.0, 22), ("d", 5.0, 23)]


def scored(spark):
    rows = spark.createDataFrame(ROWS, "transaction_id string, amount_src double, second int")
    time = F.timestamp_seconds("second")
    return rows.select("transaction_id", "amount_src", time.alias("processed_at"), time.alias("inserted_at"))


def contents(df):
    return sorted((r.transaction_id or "", r.amount_src) for r in df.collect())


def test_batches_add_up_to_the_rebuilt_store(spark, tmp_path):
    store, rows = str(tmp_path / "store"), scored(spark)
    parts = {n: rows.where(F.floor(F.unix_seconds("inserted_at") / 10) == n) for n in range(4)}
    for n, part in parts.items():  # the last one is empty
        apply_batch(part, store, n)
    expected = contents(rebuild_scored_store(rows))
    assert contents(read_store(spark, store)) == expected
    for n in (2, 0, 1):
        apply_batch(parts[n], store, n)
        assert contents(read_store(spark, store)) == expected


def test_a_batch_that_broke_off_is_written_again(spark, tmp_path):
    store, rows = str(tmp_path / "store"), scored(spark)
    half = tmp_path / "store" / "batch_id=0" / "_temporary"
    half.mkdir(parents=True)
    apply_batch(rows, store, 0)
    rows.limit(1).write.mode("overwrite").parquet(batch_path(store, 0))
    apply_batch(rows, store, 0)
    assert contents(read_store(spark, store)) == contents(rebuild_scored_store(rows))
