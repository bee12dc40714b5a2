"""Where the test tables are, and DuckDB views over them."""

import os

import duckdb

TABLES = ["posts", "comments", "topic_messages", "digest_requests", "communities"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
