"""The manager classification file: whitespace-separated text, one manager-year per line.

Each line holds 13 fields separated by runs of spaces, tabs or carriage
returns: mgrno, mgrver, permkey, year (integers), then type, tqi, p_tqi, isc,
p_isc, gsc, p_gsc, tax, p_tax (strings). A field ``.`` is NULL. The parse is a
plain Spark projection over a text column, so it scales with the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_FIELDS = (("mgrno", "bigint"), ("mgrver", "int"), ("permkey", "bigint"), ("year", "int"))
STRING_FIELDS = ("type", "tqi", "p_tqi", "isc", "p_isc", "gsc", "p_gsc", "tax", "p_tax")
N_FIELDS = len(INT_FIELDS) + len(STRING_FIELDS)

PARSED_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType() if t == "bigint" else T.IntegerType()) for n, t in INT_FIELDS]
    + [T.StructField(n, T.StringType()) for n in STRING_FIELDS]
)

_SEPARATORS = "[ \\t\\r]+"
_EDGES = "^[ \\t\\r]+|[ \\t\\r]+$"
_PLAIN_INTEGER = "^[+-]?[0-9]+$"


def _tokens(line: Column) -> Column:
    return F.split(F.regexp_replace(line, _EDGES, ""), _SEPARATORS)


def _field(tokens: Column, i: int) -> Column:
    tok = F.get(tokens, i)
    return F.when(tok != F.lit("."), tok)


def _is_content(line: Column) -> Column:
    return F.regexp_replace(line, "[ \\t\\r]", "") != F.lit("")


def _with_tokens(lines: DataFrame, line_col: str) -> DataFrame:
    line = F.col(line_col)
    return (lines.where(line.isNotNull() & _is_content(line))
            .select(line.alias("line"), _tokens(line).alias("_tok")))


def _typed_columns() -> list[Column]:
    tok = F.col("_tok")
    cols = []
    for i, (name, typ) in enumerate(INT_FIELDS):
        f = _field(tok, i)
        cols.append(F.when(f.rlike(_PLAIN_INTEGER), f.try_cast(typ)).cast(typ).alias(name))
    for j, name in enumerate(STRING_FIELDS):
        cols.append(_field(tok, len(INT_FIELDS) + j).alias(name))
    return cols


def parse_class_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed rows, one per non-blank line; repeated lines stay repeated.

    Missing trailing fields are NULL, fields after the thirteenth are ignored and
    an integer field that is not a plain base-10 integer is NULL.
    """
    return _with_tokens(lines, line_col).select(*_typed_columns())


def rejected_class_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that do not parse cleanly, with the reason: a field count other than 13,
    or an integer field that is neither ``.`` nor a plain integer."""
    t = _with_tokens(lines, line_col)
    tok = F.col("_tok")
    bad_int = F.lit(False)
    for i, (name, typ) in enumerate(INT_FIELDS):
        f = _field(tok, i)
        bad_int = bad_int | (f.isNotNull() & (~f.rlike(_PLAIN_INTEGER) | f.try_cast(typ).isNull()))
    n = F.size(tok)
    reason = (F.when(n != N_FIELDS, F.concat(F.lit("expected 13 fields, found "), n.cast("string")))
              .when(bad_int, F.lit("unreadable integer field")))
    return t.select("line", reason.alias("reason")).where(F.col("reason").isNotNull())


def manager_classes(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parsed classification rows with a usable manager and year."""
    return parse_class_lines(lines, line_col).where(F.col("mgrno").isNotNull() & F.col("year").isNotNull())


def read_class_text(spark: SparkSession, path: str) -> DataFrame:
    """A classification text file (or folder of them) as a one-column ``line`` DataFrame."""
    return spark.read.text(path).withColumnRenamed("value", "line")
