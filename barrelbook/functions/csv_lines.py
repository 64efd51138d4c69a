"""Column expressions for parsing single-line CSV records with RFC 4180 quoting.

Spark's CSV reader binds columns by position and silently repairs invalid quoting. Settlement files
vary in column order and must be rejected when truncated inside a quoted field, so their lines are
split with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is invalid."""
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def field_count(line: Column) -> Column:
    """Count the fields in a line, using :func:`split_fields` only if it contains quotes."""
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(~line.contains('"'), comma_count + 1).otherwise(
        F.array_size(split_fields(line))
    )


def extract_field(line: Column, position: Column) -> Column:
    """Return the :func:`field_text` at ``position``, splitting the line only if it has quotes.

    The line must have at least ``position`` fields.
    """
    prefix = F.call_function("substring_index", line, F.lit(","), position)
    plain_field = F.nullif(F.substring_index(prefix, ",", -1), F.lit(""))
    return F.when(~line.contains('"'), plain_field).otherwise(
        field_text(split_fields(line), position)
    )


def split_unquoted_fields(line: Column) -> Column:
    """Apply :func:`split_fields` and unquote each field. Use this when reading many fields."""
    fields = split_fields(line)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def field_position(fields: Column, name: str) -> Column:
    """Return the first 1-based position of ``name``, quoted or not, or null if it is absent."""
    variants = (name, f'"{name}"')
    positions = (
        F.nullif(F.array_position(fields, variant), F.lit(0)) for variant in variants
    )
    return F.least(*positions).cast("int")


def field_text(fields: Column, position: Column) -> Column:
    """Return the unquoted field at ``position``, or null if it is empty or out of range."""
    field = F.try_element_at(fields, position)
    return F.when(~field.isin("", '""'), _unquote(field))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
