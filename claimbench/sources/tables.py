"""Scans of the relational source tables with their declared schemas.

A table is a Parquet file or folder named ``<table>.parquet`` below a source folder, or a
JDBC table. Reading with the declared schema keeps column types fixed whatever the files
say, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from claimbench.schemas import RELATIONAL_TABLES, SOURCE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from Parquet with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(source_dir, name))


def scan_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict | None = None,
    predicates: list[str] | None = None,
    table: str | None = None,
) -> DataFrame:
    """Read one source table over JDBC and cast it to the declared schema.

    UUID and enum columns arrive as text after the cast. A UUID cannot split the read, so
    pass ``predicates`` (for example ranges of ``created_at``) to read in parallel.
    """
    from pyspark.sql import functions as F

    props = dict(properties or {})
    dbtable = table or name
    if predicates:
        raw = spark.read.jdbc(url, dbtable, predicates=predicates, properties=props)
    else:
        raw = spark.read.jdbc(url, dbtable, properties=props)
    schema = SOURCE_SCHEMAS[name]
    lower = {c.lower(): c for c in raw.columns}
    return raw.select([F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def time_range_predicates(column: str, start: str, end: str, parts: int) -> list[str]:
    """``parts`` non-overlapping SQL predicates covering ``column`` from ``start`` to ``end``
    (ISO timestamps), plus one for values outside that range and nulls, so a JDBC read of a
    table keyed by UUIDs can still run as ``parts + 1`` parallel queries."""
    t0, t1 = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)
    step = (t1 - t0) / parts
    bounds = [t0 + step * i for i in range(parts)] + [t1]
    fmt = "%Y-%m-%d %H:%M:%S.%f"
    preds = [
        f"{column} >= '{bounds[i].strftime(fmt)}' AND {column} < '{bounds[i + 1].strftime(fmt)}'" for i in range(parts)
    ]
    preds.append(f"{column} IS NULL OR {column} < '{t0.strftime(fmt)}' OR {column} >= '{t1.strftime(fmt)}'")
    return preds


@dataclass
class Tables:
    """The source tables of one data set, each read on first use.

    By default a table is the Parquet file or folder ``<source_dir>/<name>.parquet``;
    ``reader`` replaces that with any function from a table name to a DataFrame with the
    declared schema (for example a JDBC read).
    """

    spark: SparkSession
    source_dir: str
    reader: Callable[[str], DataFrame] | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.reader is not None:
                self._cache[name] = self.reader(name)
            else:
                self._cache[name] = scan_table(self.spark, self.source_dir, name)
        return self._cache[name]

    @property
    def projects(self) -> DataFrame:
        return self.get("projects")

    @property
    def project_patents(self) -> DataFrame:
        return self.get("project_patents")

    @property
    def patents(self) -> DataFrame:
        return self.get("patents")

    @property
    def patent_claims(self) -> DataFrame:
        return self.get("patent_claims")

    @property
    def jobs(self) -> DataFrame:
        return self.get("jobs")

    @property
    def job_results(self) -> DataFrame:
        return self.get("job_results")

    @property
    def claim_labels(self) -> DataFrame:
        return self.get("claim_labels")

    @property
    def label_sheets(self) -> DataFrame:
        return self.get("label_sheets")

    @property
    def label_manifests(self) -> DataFrame:
        return self.get("label_manifests")


def load_tables(spark: SparkSession, source_dir: str) -> Tables:
    return Tables(spark, source_dir)


def load_jdbc_tables(
    spark: SparkSession,
    url: str,
    properties: dict | None = None,
    predicates: dict[str, list[str]] | None = None,
    table_names: dict[str, str] | None = None,
) -> Tables:
    """Source tables read over JDBC and cast to the declared schemas.

    ``predicates`` maps a table to the predicates that split its read (see
    ``time_range_predicates``); ``table_names`` maps a table to its name in the database
    when they differ.
    """
    preds = predicates or {}
    names = table_names or {}

    def read(name: str) -> DataFrame:
        return scan_jdbc_table(spark, url, name, properties, preds.get(name), names.get(name))

    return Tables(spark, url, reader=read)


def snapshot_tables(tables: Tables, target_dir: str, names: tuple[str, ...] = RELATIONAL_TABLES) -> DataFrame:
    """Copy source tables into Parquet folders with declared types and report row counts.

    Each table is written to ``<target_dir>/<name>`` with overwrite, so a rerun after a stop
    replaces any partial copy. The counts are taken from the written copies, which Parquet
    answers from file footers.
    """
    spark = tables.spark
    rows = []
    for name in names:
        path = f"{target_dir.rstrip('/')}/{name}"
        tables.get(name).write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
