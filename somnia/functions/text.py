"""Text expressions: Unicode-aware stripping, log lines, UTC time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property (tab, LF, VT, FF, CR, space,
# NEL, NBSP, ogham space, the U+2000 spaces, line and paragraph separators,
# narrow NBSP, medium math space, ideographic space).
WHITESPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

PREDICTION_MARKER = "Predicted:"
ARROW = "→"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(col, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def after_last(col: Column, marker: str) -> Column:
    """The text after the last occurrence of ``marker`` (whole text when absent)."""
    return F.substring_index(col, marker, -1)


def parse_log_name(line: Column, marker: str = PREDICTION_MARKER) -> Column:
    """The predicted name of a log line: the stripped text after the last marker."""
    return strip_whitespace(after_last(line, marker))


def utc_text(ts: Column, joint: str = " ", point: str = ",", digits: int = 3) -> Column:
    """A timestamp's UTC date and time, whatever the session zone, with ``digits`` of the second's fraction.

    The text is taken from a time without zone: formatting a timestamp would
    shift hours that the session's zone skips.
    """
    micros = F.unix_micros(ts.cast("timestamp"))
    seconds = F.floor(micros / 1_000_000).cast("decimal(18,6)")
    whole = (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).cast("string")
    fraction = F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(F.substring(whole, 1, 10), F.lit(joint), F.substring(whole, 12, 8), F.lit(point), F.substring(fraction, 1, digits))


def utc_iso_text(ts: Column) -> Column:
    """A timestamp as ISO 8601 text in UTC, to the microsecond."""
    return utc_text(ts, "T", ".", 6)


def format_log_line(ts: Column, person: Column, name: Column, marker: str = PREDICTION_MARKER) -> Column:
    """``<UTC time> - INFO - User ID <id> -> Predicted: <name>``; a null name reads N/A."""
    return F.concat(
        utc_text(ts),
        F.lit(" - INFO - User ID "),
        person.cast("string"),
        F.lit(f" {ARROW} {marker} "),
        F.coalesce(name, F.lit("N/A")),
    )
