"""Small helpers for tests that build their own tables."""

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq


def write_tables(tables: dict) -> str:
    """Write {name: pyarrow.Table} as <tmp>/<name>.parquet and return the folder."""
    folder = tempfile.mkdtemp(prefix="sluice-test-")
    for name, table in tables.items():
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


def messages(values, arrivals, name_ts="arrival_ts"):
    """A message table: msg_id 0.., arrival times in seconds, JSON values (dicts are dumped)."""
    import datetime as dt

    base = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    return pa.table({
        "msg_id": pa.array(range(len(values)), pa.int64()),
        name_ts: pa.array([base + dt.timedelta(seconds=a) for a in arrivals], pa.timestamp("us", tz="UTC")),
        "value": pa.array([v if isinstance(v, str) else json.dumps(v, separators=(",", ":")) for v in values]),
    })
