"""Sinks: catalog namespaces and tables, replaceable views, BI CSV exports and versioned
Parquet tables for upserts.

Scratch and checkpoint locations come from the session's ``spark.checkpoint.dir``, the
shared folder a cluster names for reliable checkpoints; without it they lie in the warehouse.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the folder for data between steps: ``spark.checkpoint.dir``, else the
    context's checkpoint folder, else one in the session's warehouse."""
    base = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared")
    return "/".join([base.rstrip("/"), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark, "checkpoints"))
    return spark.sparkContext.getCheckpointDir()


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run."""
    return shared_dir(spark, "runs", f"{purpose}-{uuid.uuid4().hex[:12]}")


def _check_identifier(namespace: str) -> None:
    if not namespace or not namespace.replace("_", "").isalnum():
        raise ValueError(f"namespace must be a plain identifier, got {namespace!r}")


def _create_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace at a new folder under the shared folder, so its managed
    tables never collide with files a previous session left behind."""
    location = shared_dir(spark, "warehouse", f"{namespace}-{uuid.uuid4().hex[:12]}")
    spark.sql(f"CREATE DATABASE `{namespace}` LOCATION '{location}'")


def reset_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop the namespace with everything in it and create it empty."""
    _check_identifier(namespace)
    spark.sql(f"DROP DATABASE IF EXISTS `{namespace}` CASCADE")
    _create_namespace(spark, namespace)


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    _check_identifier(namespace)
    if not spark.catalog.databaseExists(namespace):
        _create_namespace(spark, namespace)


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Replace a catalog table with the frame's rows and return the stored table."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def append_table(df: DataFrame, name: str) -> DataFrame:
    """Add the frame's rows to a catalog table, creating it if needed, and return the stored table."""
    df.write.mode("append").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Define (or replace) a session view over the frame; each read recomputes it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder for BI tools: one header line per file, null as ``NULL``, an
    empty string as nothing, leading and trailing spaces kept. Amounts are cast to text
    first so they keep their two decimal places. An existing folder is never replaced."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    (
        text.write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "NULL")
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Splits a CSV line on commas that are outside double quotes.
_CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def read_exported_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an ``export_csv`` folder back as text: ``NULL`` is null, an empty field is the
    empty string, nothing is trimmed, and header lines are skipped."""
    header = ",".join(columns)
    lines = spark.read.text(path).where(F.col("value") != header)
    parts = F.split(F.col("value"), _CSV_SPLIT, -1)

    def field(i: int):
        raw = parts.getItem(i)
        inner = F.regexp_replace(F.regexp_extract(raw, r'(?s)^"(.*)"$', 1), '""', '"')
        text = F.when(raw.rlike(r'(?s)^".*"$'), inner).otherwise(raw)
        return F.when(raw == "NULL", F.lit(None).cast("string")).otherwise(text)

    return lines.select(*[field(i).alias(c) for i, c in enumerate(columns)])


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10000, mode: str = "overwrite") -> None:
    """Load a frame into a relational table with batched inserts, one connection per
    task (partitions write in parallel)."""
    df.write.mode(mode).option("batchsize", batch_size).jdbc(url, table, properties=properties or {})


def jdbc_read(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a query's result back from a relational database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


class VersionedTable:
    """A Parquet table for upserts without a table format. A full version lies in ``v=<n>``;
    later changes are deltas in ``d=<n>`` that hold only their own rows. Readers take the
    newest full version with all deltas after it and keep the winning row of each key."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def versions(self, kind: str = "v") -> list[int]:
        fs, path = self._fs()
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith(f"{kind}=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def rows(self) -> DataFrame | None:
        """Rows of the newest full version and of all deltas after it."""
        full = self.versions()[-1:]
        deltas = [n for n in self.versions("d") if not full or n > full[0]]
        paths = [f"{self.root}/v={n}" for n in full] + [f"{self.root}/d={n}" for n in deltas]
        parts = [self.spark.read.parquet(p) for p in paths]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def next_number(self) -> int:
        return max([-1, *self.versions(), *self.versions("d")]) + 1

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Store a full version."""
        n = self.next_number() if version is None else version
        df.write.mode("overwrite").parquet(f"{self.root}/v={n}")
        return self.spark.read.parquet(f"{self.root}/v={n}")

    def append(self, df: DataFrame, number: int | None = None) -> None:
        """Store a delta; the same number again replaces it, so a replay changes nothing."""
        n = self.next_number() if number is None else number
        df.write.mode("overwrite").parquet(f"{self.root}/d={n}")
