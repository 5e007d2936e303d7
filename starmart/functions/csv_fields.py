"""Parse CSV lines whose column count and order vary between files.

Spark's CSV reader applies one schema to all files by position and cannot distinguish missing fields
from empty ones. ERP exports need per-file schemas and that distinction, so their lines are read as
text and split here.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a delimiter, any quoted segments ("" ends one and starts the next), then unquoted text.
_FIELD = r'{0}((?:"[^"]*+")*+[^{0}]*+)'
ISO_DATE_FORMAT = "yyyy-MM-dd"
_ISO_DATE = r"^ *(?!0000)\d{4}-\d{2}-\d{2} *\z"
_DECIMAL_NUMBER = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options for the exports in a landing directory.

    Only files whose names match the glob `pattern` are read, which excludes incomplete uploads
    such as `sales.csv.tmp`. `encoding` must be UTF-8, UTF-16 or a single-byte encoding, and
    `date_format` is a Spark datetime pattern.
    """

    pattern: str = "*.{csv,CSV,txt,TXT,csv.gz}"
    encoding: str = "utf-8"
    delimiter: str = ","
    date_format: str = ISO_DATE_FORMAT

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ValueError(
                "The delimiter must be one character, not a quote or a line break"
            )


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Split a CSV line into an array of fields, preserving quotes."""
    field_pattern = _FIELD.format(f"\\x{{{ord(delimiter):x}}}")
    return F.regexp_extract_all(
        F.concat(F.lit(delimiter), line), F.lit(field_pattern), 1
    )


def unquote(field: Column) -> Column:
    """If a field is quoted, strip the enclosing quotes and unescape doubled quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def field_at(fields: Column, position: Column) -> Column:
    """Return the unquoted field at a 1-based position, or null if it is empty or missing."""
    return F.nullif(unquote(F.get(fields, position - 1)), F.lit(""))


def parse_field(
    text: Column, data_type: str, date_format: str = ISO_DATE_FORMAT
) -> Column:
    """Parse a field as a `date`, `double` or `string`, returning null if it is malformed.

    Regex validation rejects values a plain cast accepts, like `2025` as a date or `5d` as a number.
    """
    if data_type == "string":
        return text
    if data_type == "date" and date_format != ISO_DATE_FORMAT:
        return F.try_to_date(F.trim(text), date_format)
    pattern = {"date": _ISO_DATE, "double": _DECIMAL_NUMBER}[data_type]
    return F.when(text.rlike(pattern), text.try_cast(data_type))
