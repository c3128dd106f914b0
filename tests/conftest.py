import duckdb
import pytest

from tickloom import session

LANDED_TABLES = ["trade_messages", "candle_pages", "instrument_responses", "tracked_pairs", "heartbeat_log",
                 "health_policy", "load_history"]


@pytest.fixture(scope="session")
def spark():
    s = (session.builder("tickloom-tests", "local[8]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.showConsoleProgress", "false")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def duck():
    def connect(root: str):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in LANDED_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
        return con
    return connect
