"""Row-level rules shared by the jobs: good ratings, check-in pieces, categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating counts as a good experience from this many stars up.
GOOD_STARS = 4.0

# Category labels that make a business a restaurant, food or nightlife place.
RFN_CATEGORIES = ["restaurants", "food", "nightlife"]

# Check-in times are packed into one string with exactly this separator.
CHECKIN_SEPARATOR = ", "

# Leading or trailing Unicode white space (tabs and no-break spaces included).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_good(stars: Column | str) -> Column:
    """True for a rating of at least four stars; NULL and NaN are never good."""
    s = _col(stars)
    return F.coalesce(s.isNotNull() & ~F.isnan(s) & (s >= F.lit(GOOD_STARS)), F.lit(False))


def good_count(ratings: Column | str) -> Column:
    """Number of good ratings in an array of ratings; 0 for a NULL array."""
    kept = F.filter(_col(ratings), lambda s: ~F.isnan(s) & (s >= F.lit(GOOD_STARS)))
    return F.coalesce(F.array_size(kept), F.lit(0)).cast("long")


def count_of(arr: Column | str) -> Column:
    """Length of an array as a BIGINT, 0 for NULL."""
    return F.coalesce(F.array_size(_col(arr)), F.lit(0)).cast("long")


def checkin_pieces(packed: Column | str) -> Column:
    """The visit times of a packed check-in string, split on exactly ', '."""
    return F.split(_col(packed), CHECKIN_SEPARATOR, -1)


def checkin_count(packed: Column | str) -> Column:
    """Pieces of a packed check-in string; '' and 'a,b' count 1, NULL counts 0."""
    return F.coalesce(F.array_size(checkin_pieces(packed)), F.lit(0)).cast("long")


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def category_labels(categories: Column | str) -> Column:
    """Comma-separated categories as normalised labels: stripped, lower-cased, empty ones kept."""
    return F.transform(F.split(_col(categories), ",", -1), lambda x: F.lower(strip_unicode(x)))


def is_rfn(categories: Column | str) -> Column:
    """True when a whole label equals restaurants, food or nightlife; NULL categories give false."""
    wanted = F.array(*[F.lit(c) for c in RFN_CATEGORIES])
    hit = F.exists(category_labels(categories), lambda x: F.array_contains(wanted, x))
    return F.coalesce(hit, F.lit(False))
