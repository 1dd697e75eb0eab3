"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from vigilo.session import local_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="vigilo-tests-")
    session = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


TABLES = ("slot_records", "payment_figures", "instrument_activity", "ledger_entries", "gl_accounts",
          "ledger_parties", "exposures", "trading_positions", "party_groups", "credit_obs",
          "isin_rejections", "reported_lines")


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over the tables of ``data_dir`` registered as views."""
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normalise(rows) -> list[tuple]:
    """Rows as comparable tuples: floats rounded, sorted with nulls first."""
    def value(v):
        if isinstance(v, float):
            return round(v, 9)
        return v

    out = [tuple(value(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is not None, str(type(v)), v) if v is not None else (False, "", "")
                                           for v in r))
