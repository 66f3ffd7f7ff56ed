import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    from almacen.session import build_session
    scratch = tempfile.mkdtemp(prefix="almacen-tests-")
    session = build_session("local[8]", app_name="almacen-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g", "spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck():
    import duckdb

    cons = {}

    def connect(scale: str):
        if scale not in cons:
            con = duckdb.connect()
            con.sql("SET TimeZone = 'UTC'")
            for t in ("landed_customers", "landed_products", "landed_orders", "landed_order_items"):
                con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir(scale)}/{t}.parquet'")
            cons[scale] = con
        return cons[scale]

    return connect
