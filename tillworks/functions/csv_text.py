"""Split CSV lines whose schema varies between files, and look up values by header name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    expr,
    find_in_set,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

# Match leading or trailing whitespace in a value. Each run is tried once, which keeps matching linear.
_SPACE_PATTERN = r"\p{IsWhite_Space}"
_PADDING_PATTERN = rf"{_SPACE_PATTERN}(?:(?<![^,].){_SPACE_PATTERN}*+|(?<!{_SPACE_PATTERN}.){_SPACE_PATTERN}*+(?![^,]))"
_CELL_AND_COMMA_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant string array. The values must not contain commas."""
    return split(lit(",".join(values)), ",")


def parse_header(header: Column | str) -> Column:
    """Split a header line into column names, exactly as written."""
    return split(header, ",")


def header_position(name: str, header: Column | str) -> Column:
    """Return the 1-based position of the first occurrence of `name` in the header, or 0 if absent."""
    return find_in_set(lit(name), header)


def split_unquoted_line(line: Column | str) -> Column:
    """Split a line into trimmed values without quote handling. A null line is treated as empty."""
    return split(
        regexp_replace(coalesce(line, lit("")), f"(?s){_PADDING_PATTERN}", ""), ","
    )


def split_quoted_line(line: Column | str) -> Column:
    """Split a line at the commas outside double quotes. Cells keep their quotes."""
    quote_aware_split = regexp_extract_all(
        concat(line, lit(",")), lit(_CELL_AND_COMMA_PATTERN), 1
    )
    return when(contains(line, lit('"')), quote_aware_split).otherwise(split(line, ","))


def unquote(col_name: str) -> Column:
    """Unquote and unescape the CSV cell in the named column. Empty values become null."""
    return expr(f"""CASE WHEN {col_name} IN ('', '""') THEN NULL
            WHEN {col_name} LIKE '"%"' THEN replace(substr({col_name}, 2, length({col_name}) - 2), '""', '"')
            ELSE {col_name} END""")
