"""Strict readers for the shop tables.

``read_table`` reads ``<tables_dir>/<name>.parquet`` and fails when a declared column is missing or has
another type, so a changed upstream export stops the job instead of producing silent NULLs.
``load_shop`` gives lazily read, text-normalised tables: attribution and URL columns are trimmed and
lower-cased once, in a projection that stays inside the scan stage (no shuffle).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.expressions import clean_text
from shoplens.sources.schemas import SHOP_SCHEMAS, TEXT_COLUMNS


class SchemaMismatch(ValueError):
    """A table's files do not carry the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual, declared, exact: bool = False) -> None:
    """Raise ``SchemaMismatch`` for missing or mistyped columns, and with ``exact`` for undeclared ones too."""
    found = {f.name.lower(): f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        dtype = found.get(field.name.lower())
        if dtype is None:
            problems.append(f"missing column {field.name}")
        elif dtype != field.dataType:
            problems.append(f"{field.name} is {dtype.simpleString()}, expected {field.dataType.simpleString()}")
    if exact:
        problems += [f"undeclared column {c}" for c in found if c not in {f.name.lower() for f in declared.fields}]
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def check_part_files(spark: SparkSession, tables_dir: str, name: str) -> None:
    """Raise ``SchemaMismatch`` if any part file of a table has an undeclared or mistyped column.

    Spark merges the schemas of all files in tasks. A column that only some of the files lack isn't seen this way.
    """
    try:
        merged = spark.read.option("mergeSchema", True).parquet(table_path(tables_dir, name)).schema
    except Exception as problem:  # comes as an error of the JVM bridge
        if "CANNOT_MERGE_SCHEMAS" not in str(problem):
            raise
        raise SchemaMismatch(f"{name}: part files differ in a column's type") from problem
    check_schema(name, merged, SHOP_SCHEMAS[name], exact=True)


# Column metadata that the cleaning load puts on a table's first column: text is normalised and exact
# repeats are removed, so readers may skip both steps and let text predicates reach the Parquet scan.
CLEANED_MARK = "shoplens.cleaned"

# (application id, path) -> whether the files carry CLEANED_MARK, for paths already checked in this process.
_CHECKED: dict[tuple[str, str], bool] = {}


def is_cleaned(schema) -> bool:
    return bool(schema.fields) and bool(schema.fields[0].metadata.get(CLEANED_MARK))


def mark_cleaned(df: DataFrame) -> DataFrame:
    """Tag ``df``'s first column with ``CLEANED_MARK`` (stored in the Parquet schema on write)."""
    first = df.columns[0]
    return df.select(F.col(first).alias(first, metadata={CLEANED_MARK: True}), *df.columns[1:])


def read_table(spark: SparkSession, tables_dir: str, name: str, recheck: bool = False) -> DataFrame:
    """Read one raw table with its declared schema; raise ``SchemaMismatch`` on any difference.

    The files' own schema is checked once per application and path (reading it costs a small Spark job);
    the returned DataFrame always scans with the declared schema, so no inference runs per report.
    """
    declared = SHOP_SCHEMAS[name]
    path = table_path(tables_dir, name)
    key = (spark.sparkContext.applicationId, path)
    if recheck or key not in _CHECKED:
        actual = spark.read.parquet(path).schema
        check_schema(name, actual, declared)
        _CHECKED[key] = is_cleaned(actual)
    return spark.read.schema(declared).parquet(path)


def cleaned_on_disk(spark: SparkSession, tables_dir: str, name: str) -> bool:
    """Whether the table was written by the cleaning load (checked with ``read_table``)."""
    read_table(spark, tables_dir, name)
    return _CHECKED[(spark.sparkContext.applicationId, table_path(tables_dir, name))]


def normalise(name: str, df: DataFrame) -> DataFrame:
    """Trim and lower-case the table's free-text attribution columns; other columns pass unchanged."""
    text = set(TEXT_COLUMNS.get(name, ()))
    if not text:
        return df
    return df.select(*[clean_text(c).alias(c) if c in text else c for c in df.columns])


class ShopTables:
    """The six shop tables of one folder, read on first use and text-normalised.

    Rows are not de-duplicated here: each report removes repeated rows only where they could change
    its answer, which keeps a shuffle of the largest table out of most plans. Tables written by the
    cleaning load are read as they are: their text is already normalised, so equality predicates on
    source, campaign, device, referrer and URL are pushed into the Parquet scan, and their rows are
    already unique, so ``without_copies`` needs no shuffle.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def _load(self, name: str) -> DataFrame:
        raw = read_table(self.spark, self.tables_dir, name)
        return raw if cleaned_on_disk(self.spark, self.tables_dir, name) else normalise(name, raw)

    def without_copies(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` of table ``name`` (or a filtered part of it) with redelivered copies kept once.

        Copies share the table's key, so they are dropped by key; call this after filtering so that only
        the rows a report needs are shuffled. Tables from the cleaning load are returned unchanged.
        """
        if cleaned_on_disk(self.spark, self.tables_dir, name):
            return rows
        return rows.dropDuplicates([SHOP_SCHEMAS[name].fields[0].name])

    @cached_property
    def sessions(self) -> DataFrame:
        return self._load("website_sessions")

    @cached_property
    def pageviews(self) -> DataFrame:
        return self._load("website_pageviews")

    @cached_property
    def orders(self) -> DataFrame:
        return self._load("shop_orders")

    @cached_property
    def items(self) -> DataFrame:
        return self._load("order_items")

    @cached_property
    def refunds(self) -> DataFrame:
        return self._load("order_item_refunds")

    @cached_property
    def products(self) -> DataFrame:
        return self._load("products")


def load_shop(spark: SparkSession, tables_dir: str) -> ShopTables:
    return ShopTables(spark, tables_dir)
