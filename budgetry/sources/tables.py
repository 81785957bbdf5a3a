"""Typed readers for the budget's raw input tables.

Each submitted workbook's sheets arrive as long Parquet tables.  Reading
with an explicit schema avoids schema inference and lets Catalyst prune
columns and push filters (sheet, driver, t) into the scans.
"""

from __future__ import annotations

import functools
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from budgetry.sources.portfolios import by_portfolio

SCHEMAS: dict[str, T.StructType] = {
    "portfolios": T.StructType([
        T.StructField("portfolio_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("product_class", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("subproduct", T.StringType()),
        T.StructField("start_month", T.IntegerType()),
        T.StructField("start_year", T.IntegerType()),
        T.StructField("num_months", T.IntegerType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "driver_cells": T.StructType([
        T.StructField("portfolio_id", T.StringType()),
        T.StructField("scenario", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("driver", T.StringType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("cell_text", T.StringType()),
    ]),
    "flow_rates": T.StructType([
        T.StructField("portfolio_id", T.StringType()),
        T.StructField("scenario", T.StringType()),
        T.StructField("from_bucket", T.StringType()),
        T.StructField("to_bucket", T.StringType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("rate", T.DoubleType()),
    ]),
    "member_rates": T.StructType([
        T.StructField("portfolio_id", T.StringType()),
        T.StructField("scenario", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("ord", T.IntegerType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "opening_balances": T.StructType([
        T.StructField("portfolio_id", T.StringType()),
        T.StructField("book", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("ord", T.IntegerType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("balance", T.DoubleType()),
    ]),
    "promo_terms": T.StructType([
        T.StructField("portfolio_id", T.StringType()),
        T.StructField("scenario", T.StringType()),
        T.StructField("promo", T.StringType()),
        T.StructField("promo_time", T.IntegerType()),
        T.StructField("postpromo", T.DoubleType()),
        T.StructField("ftp_rate_promo", T.DoubleType()),
        T.StructField("ftp_rate_postpromo", T.DoubleType()),
    ]),
    "tenor_terms": T.StructType([
        T.StructField("portfolio_id", T.StringType()),
        T.StructField("scenario", T.StringType()),
        T.StructField("tenor", T.StringType()),
        T.StructField("months", T.DoubleType()),
        T.StructField("eop_historical", T.DoubleType()),
    ]),
    "report_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("budget_year", T.IntegerType()),
        T.StructField("selection", T.StringType()),
    ]),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of an input table as they arrive in ``<folder>/<name>*.parquet``, each a file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


@dataclass
class Inputs:
    """The raw assumption tables of one budget run (all lazy DataFrames)."""

    portfolios: DataFrame
    driver_cells: DataFrame
    flow_rates: DataFrame
    member_rates: DataFrame
    opening_balances: DataFrame
    promo_terms: DataFrame
    tenor_terms: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Inputs:
        return cls(**{name: read_table(spark, folder, name) for name in cls.__dataclass_fields__})

    def only(self, portfolios: DataFrame) -> Inputs:
        """The same inputs restricted to the given portfolios (rows with a ``portfolio_id``)."""
        ids = portfolios.select("portfolio_id")

        def kept(rows: DataFrame) -> DataFrame:
            if "scenario" in rows.columns:
                return by_portfolio(rows, ids, "left_semi")
            return rows.join(ids, "portfolio_id", "left_semi")

        return Inputs(**{name: kept(getattr(self, name)) for name in self.__dataclass_fields__})

    def until(self, year: int) -> Inputs:
        """The same inputs with every plan ending in December of ``year`` at the latest.

        No formula looks ahead, so earlier months keep their values.  Plans that start later drop out.
        """
        months = (year - F.col("start_year")) * 12 + 13 - F.col("start_month")
        return replace(self, portfolios=self.portfolios.withColumn(
            "num_months", F.least("num_months", months.cast("int"))))

    def with_other_provisions(self, member_rates: DataFrame) -> Inputs:
        """Inputs whose ``member_rates`` differ only in what provisions alone depend on.

        Stored stages (balances, income) are shared; what is not stored is planned anew.
        """
        other = replace(self, member_rates=member_rates)
        other.__dict__["_stored"] = self.__dict__.setdefault("_stored", {})
        return other


def materialize(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Store ``df`` as Parquet below the session's checkpoint folder and continue from the stored copy.

    Cuts the lineage (a lost executor re-reads the stored rows instead of
    recomputing the whole model) and keeps later query plans small.  The
    rows are computed once (one write job) and read back column by column.
    The folder comes from ``spark.checkpoint.dir`` (or
    ``SparkContext.setCheckpointDir``) and must be one that all executors share.
    ``compression`` is a Parquet codec; ``zstd`` makes large texts about a third smaller.
    """
    spark = df.sparkSession
    folder = spark.sparkContext.getCheckpointDir()
    if folder is None:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    path = f"{folder.rstrip('/')}/stages/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def stage(fn=None, *, store: bool = True):
    """Compute a model stage once per ``Inputs`` (and arguments); with ``store``, materialize it.

    Several outputs share the same stages (drivers, the balance fold, the
    class forecasts); this keeps one copy per run instead of recomputing
    and re-planning each of them for every consumer.  Small intermediate
    stages read by a single consumer use ``store=False``: they are built
    once but stay part of their consumer's plan.
    """
    def decorate(f):
        @functools.wraps(f)
        def wrapper(inputs, *args, **kwargs):
            key = (f.__module__, f.__qualname__, args, tuple(sorted(kwargs.items())))
            stages = inputs.__dict__.setdefault("_stored" if store else "_planned", {})
            if key not in stages:
                df = f(inputs, *args, **kwargs)
                stages[key] = materialize(df) if store else df
            return stages[key]
        return wrapper

    return decorate(fn) if fn is not None else decorate
