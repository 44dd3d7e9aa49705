"""Split raw CSV text into records and fields without normalizing it.

Spark's CSV reader pads or truncates records to fit the schema and normalizes line endings inside
quotes. That is fine for loading trusted files, but not for validating incoming ones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetry.functions.text import null_if_empty

# RFC 4180, with LF or CRLF line endings. Possessive quantifiers keep matching linear in time and
# constant in stack depth, regardless of field length.
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n))++'
_FIELD_AND_COMMA = r'((?:"[^"]*+")*+[^,]*+),'


def split_csv_records(content: Column) -> Column:
    """Split file content into records, dropping line endings and empty lines."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def _split_raw_fields(text: Column) -> Column:
    return F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1)


def csv_field_count(text: Column) -> Column:
    """Count the fields in a record, including empty ones."""
    return F.size(_split_raw_fields(text))


def csv_fields(text: Column) -> Column:
    """Parse a record into unquoted, untrimmed fields. Empty fields, quoted or not, become null."""

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"')
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    return F.transform(
        _split_raw_fields(text), lambda field: null_if_empty(unquote(field))
    )
