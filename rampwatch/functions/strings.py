"""String cleaning and strict CSV parsing. The patterns never backtrack, so matching takes linear time."""

from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

from rampwatch.functions.literals import text
from rampwatch.functions.times import DATE_PATTERN

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def strip(value: str) -> str:
    """Trim leading and trailing Unicode whitespace. Spark's default ``trim`` leaves tabs and no-break spaces."""
    return f"btrim({value}, {text(WHITE_SPACE)})"


def is_well_quoted(line: str) -> str:
    """Check that every CSV field either has no quotes or is fully quoted with inner quotes doubled."""
    return rf"""(NOT contains({line}, '"') OR {line} RLIKE r'\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z')"""


def split_csv_fields(line: str) -> str:
    """Split a correctly quoted CSV line into fields, preserving their quotes."""
    quoted_fields = f"regexp_extract_all(concat({line}, ','), r'\\G({_CSV_FIELD}),', 1)"
    return f"""IF(contains({line}, '"'), {quoted_fields}, split({line}, ','))"""


def unquote(field: str) -> str:
    """Remove the enclosing quotes from a valid CSV field and unescape inner quotes."""
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unescaped}, {field})"""


def parse_strictly(value: str, data_type: DataType) -> str:
    """Parse a string as ``data_type``, returning null if it is malformed or out of range.

    A plain cast would also accept padding, plus signs, exponents, NaN and partial dates.
    """
    if isinstance(data_type, StringType):
        return value
    parsed = f"try_cast({value} AS {data_type.simpleString()})"
    if isinstance(data_type, IntegralType):
        is_valid = rf"{value} RLIKE r'\A-?\d++\z'"
    elif isinstance(data_type, DoubleType):
        is_valid = rf"{value} RLIKE r'\A-?\d++(?:\.\d++)?\z' AND abs({parsed}) < CAST('inf' AS DOUBLE)"
    elif isinstance(data_type, DateType):
        is_valid = rf"{value} RLIKE r'\A{DATE_PATTERN}\z'"
    else:
        raise TypeError(
            f"No strict text form is defined for {data_type.simpleString()}."
        )
    return f"IF({is_valid}, {parsed}, NULL)"
