"""Parsers for the timestamp, latency and status code formats that producers send.

Spark's built-in casts are both too lenient (`2025`, `10:30:00`, a trailing `PST`) and too strict
(`20250115T103000Z`, a comma before the fraction). Each accepted format is therefore matched with a
regex and normalized to one that the cast parses correctly.

Functions take and return SQL expressions. Inputs are JSON tokens, so strings are double-quoted.
"""

from datetime import datetime

from pulselake.functions.json_values import is_number
from pulselake.functions.times import MINUTE, to_micros

# Unicode whitespace, allowed around any value.
_SPACE = r"[\s\x1c-\x1f\x85\p{Z}]*+"

# The format Spark can cast without normalization. The cast only supports offsets up to 18 hours.
_CANONICAL_ISO_PATTERN = (
    r'\A"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?+(?:Z|[+-](?:0\d|1[0-7]):\d\d)"\z'
)
_GENERAL_ISO_PATTERN = (
    r"(\d{4})(-?)(\d\d)\2(\d\d)"  # 1 year, 3 month, 4 day
    r"(?:[T ](\d\d)"  # 5 hour
    r"(?:(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d{1,6})\d*+)?)?)?"  # 7 minute, 8 second, 9 fraction
    r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?)?"
)
_GENERAL_ISO_REPLACEMENT = r"$1-$3-$4T$5:$7:$8.$9\0Z"
_OFFSET = r"\d[T ][\d:.,]++([+-][\d:]++)"
_MISSING_TIME_FIELD = r"(?<=[T:])(?=[:.])"

# day/month/year hour:minute:second
_DAY_FIRST_PATTERN = r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?:\d\d?:\d\d?)"
_DAY_FIRST_REPLACEMENT = "$3-$2-$1T$4Z"

# Epoch values with a larger magnitude are interpreted as milliseconds.
_MAX_EPOCH_SECONDS = 20_000_000_000


def iso_timestamp(token: str) -> str:
    """Parse an ISO 8601 string as a timestamp, returning null if it is invalid.

    Accepts a calendar date with an optional time at hour, minute or second precision, in extended
    or basic format. Fractions are truncated to microseconds. The offset must be under 24 hours and
    defaults to UTC.
    """
    normalized = _replace_full_match(
        token, _GENERAL_ISO_PATTERN, _GENERAL_ISO_REPLACEMENT
    )
    local_ts = f"try_cast(regexp_replace({normalized}, r'{_MISSING_TIME_FIELD}', '00') AS timestamp)"
    hhmm = f"int(rpad(replace(regexp_extract({token}, r'{_OFFSET}', 1), ':'), 5, '0'))"
    offset_micros = f"({hhmm} div 100 * 60 + {hhmm} % 100) * {to_micros(MINUTE)}"
    return f"""if({token} RLIKE r'{_CANONICAL_ISO_PATTERN}',
        try_cast(replace({token}, '"') AS timestamp),
        timestamp_micros(unix_micros({local_ts}) - {offset_micros}))"""


def iso_or_day_first_timestamp(token: str) -> str:
    """Like `iso_timestamp`, but parse text with a slash as UTC `day/month/year hour:minute:second`."""
    day_first = f"try_cast({_replace_full_match(token, _DAY_FIRST_PATTERN, _DAY_FIRST_REPLACEMENT)} AS timestamp)"
    return f"if(contains({token}, '/'), {day_first}, {iso_timestamp(token)})"


def extract_number(token: str) -> str:
    """Extract the number from a numeric token or a string like `-12.5`; empty if there is none."""
    pattern = _full_match_pattern(r"([+-]?\d++(?:\.\d++)?)")
    return f"if({is_number(token)}, {token}, regexp_extract({token}, r'{pattern}', 1))"


def epoch_timestamp(number: str) -> str:
    """Convert epoch seconds or millis from `extract_number` to the nearest timestamp, or null."""
    exact = f"try_cast({number} AS decimal(30,15))"
    magnitude = f"abs(try_cast({number} AS double))"
    micros_per_unit = f"if(abs({exact}) > {_MAX_EPOCH_SECONDS}, 1000BD, 1000000BD)"
    # Check the magnitude first so extreme exponents never reach the decimal arithmetic.
    return f"""timestamp_micros(CASE
        WHEN {magnitude} < 1e-9 THEN 0 WHEN {magnitude} < 1e15 THEN bigint(round({exact} * {micros_per_unit}))
    END)"""


def null_if_out_of_range(ts: str) -> str:
    """Null out timestamps outside the years 1 to 9999, the range that every reader supports."""
    min_ts, max_ts = (
        f"timestamp_micros({to_micros(bound)})"
        for bound in (datetime.min, datetime.max)
    )
    return f"if({ts} >= {min_ts} AND {ts} <= {max_ts}, {ts}, NULL)"


def extract_integer_digits(token: str, unit: str = "") -> str:
    """Extract the sign and digits from text like ` +063 ms ` (unit optional); empty if no match."""
    pattern = _full_match_pattern(rf"([+-]?\d++){_SPACE}(?:{unit})?")
    return f"regexp_extract({token}, r'{pattern}', 1)"


def is_blank(token: str) -> str:
    """Check whether a string token is empty or contains only whitespace."""
    return f"({token} RLIKE r'{_full_match_pattern('')}')"


def _replace_full_match(token: str, pattern: str, replacement: str) -> str:
    # The second alternative matches any other token with empty groups, so the later cast fails.
    return rf"regexp_replace({token}, r'(?s){_full_match_pattern(pattern)}|\A.*+', r'{replacement}')"


def _full_match_pattern(pattern: str) -> str:
    return rf'\A"{_SPACE}{pattern}{_SPACE}"\z'
