"""Table scans: read the source tables from configurable locations and formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from flightmart.sources.schemas import SCHEMAS, SOURCE_TABLES, conform


@dataclass(frozen=True)
class TableSource:
    """Where and how the source tables are stored.

    ``location`` is a pattern with a ``{name}`` placeholder, for example
    ``"s3://bucket/airline/{name}.parquet"``; ``names`` maps a logical table
    name to its physical name (the legs table is called ``ticket_flights_v1``
    in some deployments). With ``fmt="table"`` the physical name is read from
    the session catalog with ``spark.table``.
    """

    location: str = "{name}"
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    names: Mapping[str, str] = field(default_factory=dict)
    folder_path: str | None = None
    globs: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def folder(cls, base: str, fmt: str = "parquet", **kw) -> "TableSource":
        """Tables stored as ``<base>/<name>.<fmt>``."""
        return cls(location=f"{base.rstrip('/')}/{{name}}.{fmt}", fmt=fmt, **kw)

    @classmethod
    def landing(cls, folder: str, globs: Mapping[str, str], fmt: str = "parquet") -> "TableSource":
        """Tables whose files land in one shared ``folder``.

        A table named in ``globs`` is every file of ``folder`` matching its
        pattern (for example ``flights-*.parquet``); the others are stored as
        ``<folder>/<name>.<fmt>``.
        """
        base = folder.rstrip("/")
        return cls(location=f"{base}/{{name}}.{fmt}", fmt=fmt, folder_path=base, globs=dict(globs))

    def physical(self, name: str) -> str:
        return self.names.get(name, name)

    def path(self, name: str) -> str:
        return self.location.format(name=self.physical(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read one table and check it against its declared schema."""
        if self.fmt == "table":
            raw = spark.table(self.physical(name))
        else:
            reader = spark.read.format(self.fmt).options(**dict(self.options))
            if self.fmt in ("csv", "json"):
                reader = reader.schema(SCHEMAS[name])
            if name in self.globs:
                raw = reader.load(f"{self.folder_path}/{self.globs[name]}")
            else:
                raw = reader.load(self.path(name))
        return conform(raw, name)


class Tables:
    """Lazily read, schema-checked source tables, reachable as attributes."""

    def __init__(self, spark: SparkSession, source: TableSource):
        self.spark = spark
        self.source = source
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def folder(cls, spark: SparkSession, base: str, fmt: str = "parquet") -> "Tables":
        return cls(spark, TableSource.folder(base, fmt))

    @classmethod
    def frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Tables":
        """Tables given as DataFrames (for tests and notebooks)."""
        t = cls(spark, TableSource())
        for name, df in frames.items():
            t._cache[name] = conform(df, name)
        return t

    def get(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = self.source.read(self.spark, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)

    def all(self, names: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
        return {n: self.get(n) for n in names}
