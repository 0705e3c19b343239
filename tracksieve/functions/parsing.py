"""Strict parsers for raw strings. Invalid input becomes null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracksieve.functions.sql_text import quoted

# Spark's casts validate numeric syntax, but also accept 'NaN', '1d', hexadecimal and control
# characters. A character allowlist rejects those much more cheaply than a full grammar.
_NUMERIC_CHARS_PATTERN = r"\A[-+.0123456789eE \t\n\x0B\f\r]+\z"

# RFC 4180. Possessive quantifiers keep matching linear and avoid stack overflows on long records.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_DELIMITED_FIELD = rf'"?+((?<="){_QUOTED_CONTENT}|[^,]*+)"?+,'


def text_or_null_sql(col_name: str) -> str:
    """Return SQL that converts empty strings to null."""
    return f"CASE WHEN {quoted(col_name)} != '' THEN {quoted(col_name)} END"


def parse_number_sql(col_name: str, sql_type: str) -> str:
    """Return SQL that parses a number as ``sql_type``, allowing a sign and surrounding whitespace.

    An ``int`` must be all digits, while a ``double`` may use decimal or scientific notation.
    """
    raw_col = quoted(col_name)
    return f"CASE WHEN {raw_col} RLIKE r'{_NUMERIC_CHARS_PATTERN}' THEN try_cast({raw_col} AS {sql_type}) END"


def finite_or_null_sql(col_name: str) -> str:
    """Return SQL that converts non-finite doubles, such as overflowed values, to null."""
    return (
        f"CASE WHEN abs({quoted(col_name)}) < double('inf') THEN {quoted(col_name)} END"
    )


def parse_csv_fields(col_name: str) -> Column:
    """Parse a CSV record into an array of unquoted fields, or null if it violates RFC 4180."""
    record = F.col(col_name)
    escaped_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_DELIMITED_FIELD), 1
    )
    fields = F.transform(
        escaped_fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    return F.when(record.rlike(_RECORD), fields)
