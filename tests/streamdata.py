"""Split a stored table into several Parquet files, so a file stream sees many batches."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq


def split_into_files(table_path: str, out_dir: str, n_files: int, sort_key, start: int = 0,
                     stop: int | None = None) -> list[str]:
    """Write chunks ``start`` to ``stop`` (of ``n_files``) of the table, in ``sort_key`` order.

    Files get increasing modification times, the order a file source reads them in.
    """
    table = pq.read_table(table_path)
    df = table.to_pandas()
    df = df.assign(__k=sort_key(df)).sort_values("__k", kind="stable").drop(columns="__k")
    os.makedirs(out_dir, exist_ok=True)
    bounds = [round(i * len(df) / n_files) for i in range(n_files + 1)]
    paths = []
    for i in range(start, n_files if stop is None else stop):
        chunk = pa.Table.from_pandas(df.iloc[bounds[i]:bounds[i + 1]], schema=table.schema, preserve_index=False)
        path = os.path.join(out_dir, f"part-{i:04d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def arrival_order(df):
    """Arrival clock of topic rows: the newest timestamp seen so far in the partition."""
    ordered = df.sort_values(["partition", "offset"])
    clock = ordered.groupby("partition")["timestamp"].cummax()
    return clock.reindex(df.index).astype("int64") * 10 + df["partition"]
