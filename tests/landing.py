"""Landing rows as a sequence of files, oldest first, for stream tests."""

import os

from pyspark.sql import functions as F


def land_in_order(rows, folder, files, order_by="loaded_at"):
    """Write ``rows`` as ``files`` Parquet files in ``order_by`` order, with increasing mtimes."""
    staged = folder + "-staged"
    rows.repartitionByRange(files, F.col(order_by)).sortWithinPartitions(order_by).write.parquet(staged)
    parts = sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    links = []
    for i, part in enumerate(parts):
        target = os.path.join(folder, f"rows-{i:04d}.parquet")
        os.link(os.path.join(staged, part), target)
        os.utime(target, (1_600_000_000 + i, 1_600_000_000 + i))
        links.append(target)
    return links
