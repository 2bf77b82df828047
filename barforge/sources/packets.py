"""Read an archive of packet files: what a packet holds is told by its path alone."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import csv, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from barforge.schemas import BAR_VALUES, PACKET_BARS
from barforge.workspace import open_folder

_NAME = re.compile(
    r"(?P<ticker>.+?)_(?P<timeframe>[^_]+)_(?P<first>\d{4}-\d\d-\d\d)(?:_to_(?P<last>\d{4}-\d\d-\d\d))?\.(?P<format>csv|json|parquet)"
)


def _bars(file: pa.NativeFile, fmt: str, schema: pa.Schema) -> pa.Table:
    if fmt == "csv":
        return csv.read_csv(file, convert_options=csv.ConvertOptions(column_types=schema))
    if fmt == "parquet":
        return pq.read_table(file)
    return pa.Table.from_pylist(json.loads(file.read()), schema=schema)


def read_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of all packets below ``folder``, with class, ticker, timeframe and range from each file's path.

    Prices and counts stay as written; ``vw`` and ``n`` are null where a packet
    has 0 or nothing. Files with other names are no packets. One instrument's
    folder is read by one task.
    """
    files, root = open_folder(folder)
    classes = [c for c in files.get_file_info(fs.FileSelector(root)) if c.type == fs.FileType.Directory]
    folders = [(c.base_name, t.base_name) for c in classes for t in files.get_file_info(fs.FileSelector(c.path)) if t.type == fs.FileType.Directory]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        schema = to_arrow_schema(PACKET_BARS)
        values = pa.schema([schema.field(name) for name in BAR_VALUES])
        for batch in batches:
            for asset_class, ticker in zip(*(column.to_pylist() for column in batch.columns)):
                for info in files.get_file_info(fs.FileSelector(f"{root}/{asset_class}/{ticker}")):
                    name = _NAME.fullmatch(info.base_name)
                    if not name or name["ticker"] != ticker:
                        continue
                    with files.open_input_file(info.path) as file:
                        bars = _bars(file, name["format"], values)
                    first, last = name["first"], name["last"] or name["first"]
                    known = [asset_class, ticker, name["timeframe"], date.fromisoformat(first), date.fromisoformat(last)]
                    columns = [pa.array([k] * len(bars), field.type) for k, field in zip(known, schema)]
                    table = pa.table([*columns, *(bars[n].cast(values.field(n).type) for n in BAR_VALUES)], schema=schema)
                    yield from table.combine_chunks().to_batches(max_chunksize=10_000)

    listed = spark.createDataFrame(folders, "asset_class string, ticker string").repartition("asset_class", "ticker")
    found = listed.mapInArrow(read, PACKET_BARS)
    return found.replace(0.0, None, "vw").replace(0, None, "n")
