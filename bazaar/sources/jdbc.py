"""Bulk transfer between the shop's relational database and the Parquet snapshots.

Reads are split across workers by ranges of each table's numeric key (Spark's partitioned JDBC
scan); writes replace a table's contents (truncate, then parallel inserts).  In the database a
product's colour and size choices live in two option tables; in the snapshots they are nested
lists on the product, so import nests them and export flattens them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import STATE_SCHEMAS

# Numeric key each table's reads are range-split on.
SPLIT_KEYS = {
    "products": "product_id", "shop_users": "user_id", "reviews": "review_id", "cart_lines": "user_id",
    "order_lines": "order_id", "addresses": "user_id", "option_colors": "product_id", "option_sizes": "product_id",
}
FLAT_PRODUCT_COLUMNS = [f.name for f in STATE_SCHEMAS["products"].fields if f.name not in ("colors", "sizes")]


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest key, computed by the database in one pushed-down query."""
    q = f"(select min({key}) as lo, max({key}) as hi from {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    return (int(row["lo"] or 0), int(row["hi"] or 0))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict, partitions: int = 64,
              key: str | None = None) -> DataFrame:
    """Read a table with ``partitions`` parallel range scans on its key."""
    key = key or SPLIT_KEYS[table]
    lo, hi = key_bounds(spark, url, table, key, properties)
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, partitions), properties=properties)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, partitions: int = 64) -> None:
    """Replace the table's contents: truncate (keeping its definition), then insert in parallel."""
    (df.repartition(partitions).write.mode("overwrite").option("truncate", "true")
     .option("batchsize", 10000).jdbc(url, table, properties=properties))


def nest_options(products: DataFrame, colors: DataFrame, sizes: DataFrame) -> DataFrame:
    """Products with their option rows nested as lists, in option-row id order."""
    c = colors.groupBy("product_id").agg(F.sort_array(F.collect_list(
        F.struct("option_color_id", "color_id", "color", "color_url"))).alias("colors"))
    s = sizes.groupBy("product_id").agg(F.sort_array(F.collect_list(
        F.struct("option_size_id", "size_id", "size"))).alias("sizes"))
    return products.select(*FLAT_PRODUCT_COLUMNS).join(c, "product_id", "left").join(s, "product_id", "left").select(
        *STATE_SCHEMAS["products"].fieldNames())


def flatten_options(products: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(products without lists, colour rows, size rows)`` for the database."""
    flat = products.select(*FLAT_PRODUCT_COLUMNS)
    colors = products.select("product_id", F.explode("colors").alias("e")).select(
        "e.option_color_id", "product_id", "e.color_id", "e.color", "e.color_url")
    sizes = products.select("product_id", F.explode("sizes").alias("e")).select(
        "e.option_size_id", "product_id", "e.size_id", "e.size")
    return flat, colors, sizes


def _typed(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STATE_SCHEMAS[name].fields])


IMPORTED = ("products", "shop_users", "reviews", "cart_lines", "order_lines", "addresses")


def import_state(spark: SparkSession, url: str, properties: dict, out_dir: str, partitions: int = 64,
                 tables: tuple[str, ...] = IMPORTED) -> dict[str, str]:
    """Load each table into a Parquet snapshot under ``out_dir`` (a new folder)."""
    paths = {}
    for name in tables:
        if name == "products":
            df = nest_options(read_jdbc(spark, url, "products", properties, partitions),
                              read_jdbc(spark, url, "option_colors", properties, partitions),
                              read_jdbc(spark, url, "option_sizes", properties, partitions))
        else:
            df = read_jdbc(spark, url, name, properties, partitions)
        paths[name] = f"{out_dir}/{name}.parquet"
        _typed(df, name).write.mode("errorifexists").parquet(paths[name])
    return paths


def export_state(spark: SparkSession, root: str, url: str, properties: dict, partitions: int = 64,
                 tables: tuple[str, ...] = IMPORTED) -> None:
    """Replace each database table's contents with the snapshot under ``root``."""
    from .tables import read_table

    for name in tables:
        df = read_table(spark, root, name)
        if name == "products":
            flat, colors, sizes = flatten_options(df)
            write_jdbc(flat, url, "products", properties, partitions)
            write_jdbc(colors, url, "option_colors", properties, partitions)
            write_jdbc(sizes, url, "option_sizes", properties, partitions)
        else:
            write_jdbc(df, url, name, properties, partitions)
