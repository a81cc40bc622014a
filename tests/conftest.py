import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from walletwatch.session import build_session

    root = tempfile.mkdtemp(prefix="walletwatch-test-")
    session = build_session(
        "local[4]",
        app_name="walletwatch-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": root,
            "spark.driver.memory": "4g",
            "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def odd_resolved(tmp_path_factory):
    """The odd tables, with inserts that tie on both times but differ reduced to one row.

    The store keeps any one of rows tied on insert and processing time, since
    such rows are copies; the odd tables break that promise on purpose, so
    exact comparisons use this copy in which every tie is a true copy.
    """
    import duckdb

    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = str(tmp_path_factory.mktemp("odd-resolved"))
    for name in os.listdir(src):
        if name != "scored_txns.parquet":
            os.symlink(os.path.join(src, name), os.path.join(out, name))
    con = duckdb.connect()
    path = os.path.join(src, "scored_txns.parquet")
    cols = [r[0] for r in con.execute(f"DESCRIBE SELECT * FROM read_parquet('{path}')").fetchall()]
    order = ", ".join(f"{c} ASC NULLS LAST" for c in cols)
    con.execute(
        f"""
        COPY (
          SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (
              PARTITION BY transaction_id, inserted_at, processed_at ORDER BY {order}) AS rn
            FROM read_parquet('{path}')
          ) WHERE rn = 1
        ) TO '{os.path.join(out, "scored_txns.parquet")}' (FORMAT parquet)
        """
    )
    con.close()
    return out
