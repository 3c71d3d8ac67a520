"""Cleaning and strict parsing of string columns. Malformed input gives null, never an error."""

from wellstar.functions.sql import literal

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number. Spark's own cast also accepts 'NaN', 'Infinity', '3d' and hexadecimal.
DECIMAL_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)? *+"


def full_match(text: str, pattern: str) -> str:
    """Check whether the whole string matches. Unlike `$`, the end anchor rejects a trailing newline."""
    anchored = rf"^(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace; `trim` removes only spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def zero_fill(text: str, width: int) -> str:
    """Pad with leading zeros. Unlike plain `lpad`, this does not truncate longer strings."""
    return f"lpad({text}, greatest(length({text}), {width}), '0')"


def well_key(uwi: str) -> str:
    """Trim and uppercase a well ID for use as a join key in reports."""
    return f"upper(trim({uwi}))"


def parse_decimal(text: str) -> str:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    number = (
        f"IF({full_match(text, DECIMAL_PATTERN)}, try_cast({text} AS DOUBLE), NULL)"
    )
    return f"nullif(nullif({number}, double('inf')), double('-inf'))"


def parse_iso_day(text: str) -> str:
    """Parse a YYYY-MM-DD date from the start of the string."""
    prefix = f"left({text}, 10)"
    return f"IF({full_match(prefix, '(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}')}, try_cast({prefix} AS DATE), NULL)"


def parse_compact_day(text: str) -> str:
    """Parse a YYYYMMDD date of exactly eight digits."""
    iso_date = (
        f"concat_ws('-', left({text}, 4), substr({text}, 5, 2), substr({text}, 7))"
    )
    return f"IF({full_match(text, '[0-9]{8}')}, try_cast({iso_date} AS DATE), NULL)"
