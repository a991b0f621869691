"""Reading the feeds' zone-less time text.

Times arrive as `yyyy-M-d H:m:s` text with one- or two-digit fields. Outer
spaces are ignored; anything else (ISO `T`, a bare year, impossible dates such
as February 30th, NULL) reads as NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted layout: four-digit year, then one- or two-digit month, day, hour, minute, second.
# Second 60 is no time here: it would read as the next minute, and at a year's end as the next year.
TIME_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):([0-5]?\d)\z"


def parse_time(text: Column | str) -> Column:
    """TIMESTAMP_NTZ read from feed time text, or NULL when it is not a valid time.

    Built from `regexp_extract` and `try_make_timestamp_ntz`, so it stays in
    the JVM, does not depend on the session time zone and never raises.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, TIME_PATTERN, i).cast("int")

    return F.when(
        t.rlike(TIME_PATTERN),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )


def year_of(text: Column | str) -> Column:
    """Calendar year of feed time text, NULL when unparsable."""
    return F.year(parse_time(text))
