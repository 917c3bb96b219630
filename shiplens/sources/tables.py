"""Read the order lines and the four network tables with declared schemas."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens import schemas

# Largest network table, in rows, that joins ship to every task as a broadcast.
# The network tables are small by nature (tens to thousands of rows); above
# this bound joins fall back to Spark's shuffle joins instead.
BROADCAST_MAX_ROWS = 200_000

NETWORK_KEYS = {
    "destinations": "state_province",
    "factories": "factory",
    "products": "product_name",
    "ship_modes": "ship_mode",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


@contextmanager
def open_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Tables written meanwhile may have ``count`` partitions without being sorted by them: a task keeps a file open for each."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, count)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class DuplicateKeyError(ValueError):
    """A network table names the same key twice, which would multiply orders."""


@dataclass(frozen=True)
class Network:
    """The four dimension tables that describe the shipping network.

    ``small`` records whether every table passed the row-count check that
    allows broadcasting it; ``dim`` applies the broadcast hint only then.
    ``rows`` holds the counted rows of each table.
    """

    destinations: DataFrame
    factories: DataFrame
    products: DataFrame
    ship_modes: DataFrame
    small: bool = False
    rows: dict | None = None

    def dim(self, name: str) -> DataFrame:
        df = getattr(self, name)
        return F.broadcast(df) if self.small else df

    def fits_broadcast(self, *tables: str, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
        """Whether the product of the counted rows of ``tables`` is within the broadcast bound."""
        if not self.rows:
            return False
        product = 1
        for t in tables:
            product *= self.rows[t]
        return product <= max_rows


def key_profile(df: DataFrame, key: str) -> tuple[int, int, int]:
    """Rows, distinct non-null keys and null keys of a dimension table."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("keys"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("nulls"),
    ).first()
    return int(row["rows"]), int(row["keys"]), int(row["nulls"])


def key_profiles(frames: dict[str, DataFrame]) -> dict[str, tuple[int, int, int]]:
    """Key profiles of several tables; the small jobs are submitted concurrently."""
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = {name: pool.submit(key_profile, df, NETWORK_KEYS[name]) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def network_from_frames(
    destinations: DataFrame,
    factories: DataFrame,
    products: DataFrame,
    ship_modes: DataFrame,
    strict: bool = True,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> Network:
    """Check the network tables and wrap them.

    With ``strict``, a duplicate key raises: a dimension joined on a repeated
    key would silently multiply order lines. The checks and the row counts
    that decide broadcasting come from one small job over the four tables.
    """
    frames = {
        "destinations": destinations,
        "factories": factories,
        "products": products,
        "ship_modes": ship_modes,
    }
    profiles = key_profiles(frames)
    small = True
    counted = {}
    for name in frames:
        rows, keys, nulls = profiles[name]
        counted[name] = rows
        if strict and keys + nulls != rows:
            raise DuplicateKeyError(
                f"{name}.{NETWORK_KEYS[name]} is not unique: {rows} rows, {keys} distinct keys"
            )
        small = small and rows <= broadcast_max_rows
    return Network(small=small, rows=counted, **frames)


def load_network(spark: SparkSession, data_dir: str, strict: bool = True) -> Network:
    return network_from_frames(
        read_table(spark, data_dir, "destinations"),
        read_table(spark, data_dir, "factories"),
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "ship_modes"),
        strict=strict,
    )
