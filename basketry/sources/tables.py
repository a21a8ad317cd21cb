"""Read the shop tables from Parquet, binding columns by name to the declared types."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry import schema as S


@dataclass(frozen=True)
class ShopTables:
    """The six shop tables as lazy DataFrames."""

    users: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    reviews: DataFrame
    events: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in S.TABLE_NAMES}


def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Select the declared columns by name, in declared order, cast to the declared types.

    A missing column is an error; extra columns are dropped. Values that do not fit the
    declared type become NULL instead of failing the job.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"{table}: missing declared column(s) {missing}")
    cols = []
    for f in schema.fields:
        src = df[present[f.name.lower()]]
        if df.schema[present[f.name.lower()]].dataType == f.dataType:
            cols.append(src.alias(f.name))
        else:
            cols.append(src.try_cast(f.dataType).alias(f.name))
    return df.select(cols)


def read_table(spark: SparkSession, path: str, schema: StructType, table: str) -> DataFrame:
    """Scan one Parquet table and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema, table)


def read_shop_tables(spark: SparkSession, root: str, prefix: str = "web_",
                     stored: bool = False) -> ShopTables:
    """Scan ``{root}/{prefix}{table}.parquet`` for the six tables.

    ``stored=False`` reads the raw exports (review dates as text); ``stored=True`` reads
    tables written by the ingest job (review dates as dates).
    """
    schemas = S.STORED_SCHEMAS if stored else S.RAW_SCHEMAS
    root = root.rstrip("/")
    return ShopTables(**{
        name: read_table(spark, f"{root}/{prefix}{name}.parquet", schemas[name], name)
        for name in S.TABLE_NAMES
    })


def table_paths(root: str, prefix: str = "web_") -> list[str]:
    """Where the six raw tables lie."""
    return [f"{root.rstrip('/')}/{prefix}{name}.parquet" for name in S.TABLE_NAMES]


def read_one(spark: SparkSession, root: str, table: str, prefix: str = "web_") -> DataFrame:
    """Scan a single raw shop table."""
    return read_table(spark, f"{root.rstrip('/')}/{prefix}{table}.parquet",
                      S.RAW_SCHEMAS[table], table)


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: the rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))
