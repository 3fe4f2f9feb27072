"""Scans of the raw inputs and writes of the result tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from shoplens.session import current_version, new_version
from shoplens.sources.schemas import PAGES_SCHEMA, PAYMENTS_SCHEMA

# Header names of the CRM's own export, mapped to the library's column names.
EXPORT_HEADERS = {
    "E-Mail": "email",
    "Datum": "purchased_at",
    "Erste Zahlung": "amount",
    "Bestell-ID": "order_id",
    "Produktname": "product_name",
    "product_type": "product_type",
    "Produkt-Gruppe": "product_group",
    "Nachname": "last_name",
    "Vorname": "first_name",
    "Land": "country",
    "Zahlungsstatus": "payment_status",
}


# Text stays as it is: edge spaces, empty values beside nulls, quotes and line breaks.
CSV_OPTIONS = {"header": True, "nullValue": "\\N", "escape": '"', "multiLine": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_reader(spark: SparkSession, path: str, **options: str) -> DataFrameReader:
    """A reader for the CSV at ``path`` that splits large files between tasks where no value holds a line break.

    A line break inside a value leaves a line with an odd number of quotes.  If there is one, each file is read whole.
    """
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    whole_lines = spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    return spark.read.options(**CSV_OPTIONS | {"multiLine": not whole_lines} | options)


def decimal_text(column: str) -> Column:
    """Money as the export writes it (``1.234,50`` or ``12,50``; ``12.50`` too) as text with a decimal point."""
    text = F.trim(column)
    return F.when(text.contains(","), F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
                  ).otherwise(text)


def read_payments(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the payment export with its explicit schema.

    ``fmt="parquet"`` reads a table already under the library's column names.
    ``fmt="csv"`` reads the CRM's own export (header row, German headers, decimal
    commas) and maps the headers to ours.  A column that the export lacks is null;
    without ``row_id``, equal dates are told apart by order id and then by value.
    """
    if fmt == "parquet":
        return spark.read.schema(PAYMENTS_SCHEMA).parquet(path)
    if fmt == "csv":
        raw = csv_reader(spark, path, nullValue="").csv(path)
        named = raw.withColumnsRenamed({k: v for k, v in EXPORT_HEADERS.items() if k in raw.columns})
        text = {c: decimal_text(c) if c == "amount" else F.col(c) for c in named.columns}
        return named.select(*[text.get(f.name, F.lit(None)).try_cast(f.dataType).alias(f.name)
                              for f in PAYMENTS_SCHEMA])
    raise ValueError(f"unsupported payment export format {fmt!r}")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Scan a landing table of shop responses (one row per landed response)."""
    return spark.read.schema(PAGES_SCHEMA).parquet(path)


def union_pages(*frames: DataFrame) -> DataFrame:
    """Concatenate landing tables of the same source as landed; duplicates stay.

    A folder of landed files is read as one table already; this joins tables
    that live apart (for example two extraction runs stored separately).
    """
    if not frames:
        raise ValueError("union_pages needs at least one table")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` to the new folder ``path`` (CSV gets a header row)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def save_and_read(df: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as the next version of the table at ``root`` and return it as written.

    Versions are never changed, so results read from an older one stay readable and
    jobs may run at the same time; the newest complete version is the current one.
    """
    spark, path = df.sparkSession, new_version(root)
    write_table(df, path, fmt)
    if fmt == "csv":
        return csv_reader(spark, path).schema(df.schema).csv(path)
    return spark.read.format(fmt).load(path)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of the Parquet table at ``root``, or None before its first."""
    path = current_version(spark, root)
    return None if path is None else spark.read.parquet(path)


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None when it has not been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
