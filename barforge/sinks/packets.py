"""Packet files: the bars of one job in one file, under its own name.

A packet is named by what it holds, '{class}/{ticker}/{ticker}_{timeframe}_{from}_to_{to}.{format}'
('_{from}' alone for a single day), so whoever gets the folder needs nothing
else to read it. Spark names the files that it writes itself, so tasks write
these: Spark formats the bars, brings each packet's together in order and counts
them; a task only copies them into the file. It does so under a hidden name and
renames the finished file. A task that starts again writes the same files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.schemas import BAR_VALUES
from barforge.sinks.files import csv_fields, json_bar_struct, sink_format
from barforge.workspace import open_folder


def packet_path(fmt: str, short_days: bool = False) -> Column:
    """Where a job's packet lies below the archive's folder."""
    first, last = F.date_format("from_day", "yyyy-MM-dd"), F.date_format("to_day", "yyyy-MM-dd")
    days = F.concat(first, F.lit("_to_"), last)
    if short_days:
        days = F.when(F.col("from_day") == F.col("to_day"), first).otherwise(days)
    name = F.concat_ws("_", "ticker", "timeframe", days)
    return F.concat(F.concat_ws("/", "asset_class", "ticker", name), F.lit(f".{fmt}"))


class _TextPacket:
    """A CSV file with a header, or one JSON array with a bar on each line."""

    def __init__(self, file: pa.NativeFile, fmt: str):
        self.file, self.json, self.started = file, fmt == "json", False
        self.file.write(b"[" if self.json else (",".join(BAR_VALUES) + "\n").encode())

    def write(self, bars: pa.RecordBatch) -> None:
        lines = bars.column(0).to_pylist()
        text = ",\n".join(lines) if self.json else "\n".join(lines) + "\n"
        self.file.write((",\n" * (self.json and self.started) + text).encode())
        self.started = True

    def close(self) -> None:
        self.file.write(b"]\n" if self.json else b"")


def write_packets(bars: DataFrame, folder: str, fmt: str) -> DataFrame:
    """Write one file for each ``path`` of ``bars``, in ``bar_no`` order; return ``path`` and ``rows`` written."""
    fmt = sink_format(fmt)
    if fmt == "parquet":
        content = [F.col(name) for name in BAR_VALUES]
    elif fmt == "csv":
        content = [F.concat_ws(",", *BAR_VALUES).alias("line")]
    else:
        content = [F.to_json(json_bar_struct()).alias("line")]
    formatted = csv_fields(bars) if fmt == "csv" else bars

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        path = packet = file = None
        rows = 0

        def finish() -> pa.RecordBatch:
            packet.close()
            file.close()
            files.move(hidden(path), f"{root}/{path}")
            return pa.RecordBatch.from_pydict({"path": pa.array([path]), "rows": pa.array([rows], pa.int64())})

        def hidden(path: str) -> str:
            parent, _, name = path.rpartition("/")
            return f"{root}/{parent}/_{name}"

        for batch in batches:
            paths = batch.column(0).dictionary_encode()  # numbered in order, as the rows are sorted
            sizes = np.bincount(paths.indices.to_numpy())
            for here, start, size in zip(paths.dictionary.to_pylist(), np.cumsum(sizes) - sizes, sizes):
                if here != path:
                    if path is not None:
                        yield finish()
                    path, rows = here, 0
                    files.create_dir(f"{root}/{path}".rpartition("/")[0])
                    file = files.open_output_stream(hidden(path))
                    schema = batch.schema.remove(0)
                    packet = pq.ParquetWriter(file, schema) if fmt == "parquet" else _TextPacket(file, fmt)
                packet.write(batch.slice(start, size).select(schema.names))
                rows += size
        if path is not None:
            yield finish()

    in_order = formatted.select("path", "bar_no", *BAR_VALUES).repartition("path").sortWithinPartitions("path", "bar_no")
    return in_order.select("path", *content).mapInArrow(write, "path string, rows long")
