"""Access a data directory as a mapping from table name to DataFrame."""

from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stageflow.schema import REQUESTS, SPECS, Tables
from stageflow.sources import files
from stageflow.sources.parquet import table_path
from stageflow.sources.store import Store


class ParquetFolder(Mapping[str, DataFrame]):
    """A directory of ``<table>.parquet`` files or subdirectories, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in self:
                raise FileNotFoundError(f"there is no table {name} in {self.folder}")
            self._opened[name] = self.spark.read.parquet(table_path(self.folder, name))
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return files.exists(self.spark, table_path(self.folder, str(name)))

    def __iter__(self) -> Iterator[str]:
        return (name for name in (*SPECS, REQUESTS) if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Return the latest published tables in ``folder``, falling back to plain ``<table>.parquet`` paths."""
    store = Store(spark, folder)
    if store.is_interrupted:
        raise FileNotFoundError(f"the export to {folder} is unfinished; run it again")
    return ChainMap(store, ParquetFolder(spark, folder))


def register_views(tables: Tables) -> None:
    """Register each table as a temporary view for use with ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of job metrics (e.g. one row per table) via Arrow, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
