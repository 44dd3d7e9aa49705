"""Helpers for identifiers, display labels and conversions between strings and other types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

# A finite decimal in ASCII digits with optional sign, point and exponent, padded by spaces only.
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def quote(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by name, even if the name contains dots or spaces."""
    return F.col(quote(name))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def default_label(name: Column) -> Column:
    """Format a column name for display, with spaces for underscores and an initial capital."""
    label = F.translate(name, "_", " ")
    return F.concat(F.upper(F.substring(label, 1, 1)), F.substr(label, F.lit(2)))


def normalize_text(text: Column) -> Column:
    """Trim and lowercase ``text`` so that variants of the same value compare equal."""
    return F.lower(F.trim(text))


def digest(*values: Column) -> Column:
    """Compute a SHA-256 hash to shuffle instead of the values when only equality matters.

    Null, an empty string and an empty array all hash differently.
    """
    fields = [value.alias(str(position)) for position, value in enumerate(values)]
    json_options = {
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    return F.unhex(F.sha2(F.to_json(F.struct(*fields), json_options), 256))


def _format_float(number: Column) -> Column:
    """Format in fixed-point notation from 0.0001 up to 1e16, otherwise scientific (``1e+16``)."""
    text = number.cast("string")
    fixed = F.regexp_replace(
        text.try_cast("decimal(38,21)").cast("string"), r"(?<=\d)0+$", ""
    )
    mantissa = F.regexp_replace(text, r"(\.0)?E.*", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    return (
        F.when(
            ~text.contains("E"),
            F.replace(F.lower(text), F.lit("infinity"), F.lit("inf")),
        )
        .when(exponent.between(-4, 15), fixed)
        .when(number.isNotNull(), F.format_string("%se%+03d", mantissa, exponent))
    )


def as_text(value: Column, data_type: DataType) -> Column:
    """Convert a value to the string representation used in pick lists and requests."""
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, BooleanType):
        return F.when(value, "True").when(~value, "False")
    if isinstance(data_type, FloatType | DoubleType):
        return _format_float(value.cast("double"))
    return value.cast("string")


def as_number(value: Column, data_type: DataType) -> Column:
    """Cast to a finite double, or null if not possible. Malformed strings never fail the job."""
    if isinstance(data_type, IntegralType):
        return value.cast("double")
    if isinstance(data_type, StringType):
        number = F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("double"))
    elif isinstance(data_type, NumericType):
        number = value.cast("double")
    else:
        return F.lit(None).cast("double")
    return F.when(F.abs(number) < float("inf"), number)
