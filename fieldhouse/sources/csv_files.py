"""CSV readers and the CSV export.

Readers bind columns to a fixed schema (by position for headerless match
files, by header otherwise) and fail the job on a value that does not
convert, instead of silently dropping or nulling it:

* text is read with ``FAILFAST`` against an all-text schema, so quoting
  errors surface, and every typed column is converted with ``cast`` under
  ANSI rules, which raises on a bad value;
* free text may hold commas, doubled quotes and line breaks, so readers of
  listings use ``multiLine`` (the large fare file is read without it, so
  it stays splittable across tasks);
* leading and trailing spaces are kept, and a quoted empty string stays an
  empty string while an empty field is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.schemas import AIRPORTS, FARES, RAW_EVENTS, RAW_MATCHES, RAW_TEAMS, ROUTES, split_ddl

# An unquoted empty field is NULL and a quoted one ("") an empty string.
# The reader maps unquoted empty fields to ``nullValue`` and quoted ones to
# ``emptyValue``; a marker that never occurs in text keeps the two apart.
_NULL_MARKER = "\u0000"

DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(?:Z|[+-]\d{2}:?\d{2})?)?$"
_KEEP_TEXT = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "FAILFAST",
    "escape": '"',
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
}


def _text_schema(ddl: str) -> str:
    return ", ".join(f"`{name}` string" for name, _ in split_ddl(ddl))


def day_of(c: Column) -> Column:
    """The day of a text that is a date or a date with a valid time; NULL
    for anything else."""
    day = F.regexp_extract(c, DATE_PATTERN, 1)
    clock = F.coalesce(F.nullif(F.regexp_extract(c, DATE_PATTERN, 2), F.lit("")), F.lit("00:00"))
    valid = F.concat(day, F.lit(" "), clock).try_cast("timestamp").isNotNull()
    return F.when(c.rlike(DATE_PATTERN) & valid, day.try_cast("date"))


def _strict_cast(c: Column, typ: str, name: str) -> Column:
    """Convert text to ``typ``; a value that does not convert fails the job."""
    if typ == "string":
        return c.alias(name)
    if typ == "boolean":
        low = F.lower(F.trim(c))
        ok = low.isin("t", "true", "1", "f", "false", "0", "y", "yes", "n", "no")
        return F.when(c.isNull(), F.lit(None).cast("boolean")).when(
            ok, low.isin("t", "true", "1", "y", "yes")
        ).otherwise(F.raise_error(F.concat(F.lit(f"bad boolean in {name}: "), c)).cast("boolean")).alias(name)
    if typ == "date":
        parsed = day_of(F.trim(c))
    else:
        parsed = F.trim(c).try_cast(typ) if hasattr(c, "try_cast") else F.trim(c).cast(typ)
    return F.when(c.isNull(), F.lit(None).cast(typ)).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"bad {typ} in {name}: "), c)).cast(typ)
    ).alias(name)


def read_typed_csv(
    spark: SparkSession,
    path: str,
    ddl: str,
    header: bool = True,
    multi_line: bool = True,
    drop: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Read CSV text against ``ddl`` and convert each column strictly."""
    reader = spark.read.options(**_KEEP_TEXT).option("header", header).option("multiLine", multi_line)
    for k, v in options.items():
        reader = reader.option(k, v)
    text = reader.schema(_text_schema(ddl)).csv(path)
    cols = [_strict_cast(F.col(f"`{n}`"), t, n) for n, t in split_ddl(ddl) if n not in drop]
    return text.select(*cols)


def read_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every headerless ``*_matches.csv`` file anywhere under ``root``,
    appended into one raw match table (fields bound by position)."""
    return read_typed_csv(
        spark,
        root,
        RAW_MATCHES,
        header=False,
        multi_line=False,
        recursiveFileLookup=True,
        pathGlobFilter="*_matches.csv",
    )


def read_teams(spark: SparkSession, path: str) -> DataFrame:
    return read_typed_csv(spark, path, RAW_TEAMS)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return read_typed_csv(spark, path, RAW_EVENTS)


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """The airport master file; the trailing filler column is dropped."""
    return read_typed_csv(spark, path, AIRPORTS, drop=("x",))


def read_routes(spark: SparkSession, path: str) -> DataFrame:
    """The quarterly route table; every field is required."""
    df = read_typed_csv(spark, path, ROUTES, multi_line=False)
    missing = F.lit(False)
    for name, _ in split_ddl(ROUTES):
        missing = missing | F.col(name).isNull()
    guard = F.when(missing, F.raise_error(F.lit("route row with an empty field"))).otherwise(F.lit(True))
    return df.where(guard)


def read_fares(spark: SparkSession, path: str) -> DataFrame:
    """The fare survey; read splittable (no multi-line records), filler dropped."""
    return read_typed_csv(spark, path, FARES, multi_line=False, drop=("xx",))


def read_inferred(spark: SparkSession, path: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """Read a CSV with column types inferred from the data.

    Inference guesses from values, so a column such as a postal code of
    digits comes back as a number and loses its leading zeros.
    ``overrides`` maps column names to the types to use instead; the file
    is then read again with those columns fixed and the rest inferred.
    """
    base = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    inferred = base.option("inferSchema", True).csv(path)
    if not overrides:
        return inferred
    ddl = ", ".join(
        f"`{f.name}` {overrides.get(f.name, f.dataType.simpleString())}" for f in inferred.schema.fields
    )
    # A value that does not fit its type fails the job instead of turning NULL.
    return base.schema(ddl).option("mode", "FAILFAST").csv(path)


def export_csv(
    df: DataFrame, fields: Sequence[str], path: str, header_names: dict[str, str] | None = None
) -> None:
    """Write ``fields`` in order, with a header, replacing ``path``.

    NULL is an empty field, an empty string is ``""``, and spaces are kept.
    Fields absent from ``df`` are written empty.  ``header_names`` renames
    header entries (for example to dotted names).
    """
    header_names = header_names or {}
    cols = [
        (F.col(f) if f in df.columns else F.lit(None).cast("string")).alias(header_names.get(f, f))
        for f in fields
    ]
    (
        df.select(*cols)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )
