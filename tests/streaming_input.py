"""Write table rows as a sequence of small Parquet files, so a file stream sees them arrive in order."""

import os

import pyarrow as pa
import pyarrow.parquet as pq


def write_in_order(table: pa.Table, folder: str, start: int, stop: int, per_file: int = 1, t0: int = 1_700_000_000):
    """Rows [start, stop) as files of ``per_file`` rows with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for n, first in enumerate(range(start, stop, per_file)):
        path = os.path.join(folder, f"part-{first:06d}.parquet")
        pq.write_table(table.slice(first, min(per_file, stop - first)), path)
        os.utime(path, (t0 + first, t0 + first))
