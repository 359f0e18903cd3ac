"""Raw input tables: one Parquet dataset per table under an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "companies",
    "filing_records",
    "price_bars",
    "ratio_snapshots",
    "label_cache",
    "filing_files",
    "source_pages",
    "keyword_terms",
    "ratio_pages",
    "web_documents",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(data_dir, name))


def read_bronze_csv(spark: SparkSession, path: str, schema, glob: str = "*.csv") -> DataFrame:
    """Headered bronze CSV files under ``path`` with a declared schema.

    Codes stay strings (no inference), quoted fields may span lines, and a
    leading byte-order mark is dropped from the first column name.
    """
    return (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("pathGlobFilter", glob).option("encoding", "UTF-8").csv(path))


def read_first_existing(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All Parquet under the first of ``paths`` that exists (e.g. silver, else gold)."""
    last_error = None
    for p in paths:
        try:
            return spark.read.option("mergeSchema", True).parquet(p)
        except Exception as exc:  # try the next location
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            last_error = exc
    raise FileNotFoundError(f"none of {paths} exists") from last_error
