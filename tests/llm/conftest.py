import duckdb
import pytest


@pytest.fixture
def run_sql(data_dir):
    """Run DuckDB SQL over the tables of the smallest data folder."""

    def run(sql, *tables):
        con = duckdb.connect()
        for table in tables:
            con.execute(f"create view {table} as select * from '{data_dir}/sf0.001/{table}.parquet'")
        return con.execute(sql).fetchall()

    return run
