"""Text column expressions for the raw dataset: lines, tokens, dates, paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than comma and white space.
TOKEN_PATTERN = r"[^,\s]+"
# Line endings accepted in raw files.
LINE_BREAK = r"\r\n|\r|\n"
DATE_PATTERN = r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})$"
# Seconds end at 59: a leap second is no valid time here.
TIME_PATTERN = r"^(\d{1,2}):(\d{1,2}):([0-5]?\d)$"
# A decimal number as files write it, without NaN, infinity or a type suffix.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(content) -> Column:
    """Lines of a whole-file string, after removing one final line ending."""
    body = F.regexp_replace(_col(content), r"(\r\n|\r|\n)\z", "")
    return F.split(body, LINE_BREAK)


def tokenize(line) -> Column:
    """Tokens of a line: runs of characters other than comma and white space."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def parse_datetime(date, time) -> Column:
    """Timestamp without zone from a date (yyyy-MM-dd or yyyy/MM/dd, unpadded
    month and day allowed) and a time (H:m:s). Null when either does not
    parse or names an impossible date such as February 30."""
    d, t = _col(date), _col(time)
    dp, tp = F.split(d, "[-/]"), F.split(t, ":")
    ok = d.rlike(DATE_PATTERN) & t.rlike(TIME_PATTERN)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(*[F.get(dp, i).cast("int") for i in range(3)],
                                 *[F.get(tp, i).cast("int") for i in range(3)]),
    )


def file_name(path) -> Column:
    """Last component of a slash-separated path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def file_stem(name) -> Column:
    """File name without its last extension (as os.path.splitext does)."""
    return F.regexp_replace(_col(name), r"(?<=.)\.[^.]*$", "")


def label_stem(start_date, start_time) -> Column:
    """Key of a label: start date without '/' followed by start time without ':'."""
    return F.concat(F.translate(_col(start_date), "/", ""), F.translate(_col(start_time), ":", ""))
