"""Column expressions over reviewer profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entry of the elite list of a reviewer who was never elite.
NEVER_ELITE = "None"
# Entry of the friends list of a reviewer without friends.
NO_FRIENDS = "None"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_never_elite(elite="elite") -> Column:
    """True when the elite list holds the ``"None"`` entry.

    A null or empty list is not "never elite": such reviewers belong to the
    elite cohort, whatever years the list holds.
    """
    return F.coalesce(F.array_contains(_col(elite), NEVER_ELITE), F.lit(False))


def cohort(elite="elite") -> Column:
    """``'normal'`` for never-elite reviewers, else ``'elite'``."""
    return F.when(is_never_elite(elite), F.lit("normal")).otherwise(F.lit("elite"))


def elite_years(elite="elite") -> Column:
    """Entries of the elite list other than ``"None"``; 0 for a null list."""
    e = _col(elite)
    return F.when(e.isNull(), F.lit(0)).otherwise(
        F.size(F.filter(e, lambda x: x != NEVER_ELITE))
    ).cast("int")


def list_length(arr) -> Column:
    """Entries in a list, ``"None"`` counting as one; null for a null list."""
    a = _col(arr)
    return F.when(a.isNotNull(), F.size(a))


def per_review(x, review_count="review_count") -> Column:
    """``x / review_count`` as a double; null when the count is 0 or null."""
    return F.try_divide(_col(x).cast("double"), _col(review_count).cast("double"))


def join_year(member_since="member_since") -> Column:
    """Sign-up year from the first four characters; null unless four digits."""
    head = F.substring(_col(member_since), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))


def elite_in_year(elite, year) -> Column:
    """True when the four-digit ``year`` (as text) is an entry of ``elite``."""
    return F.coalesce(
        F.array_contains(_col(elite), F.lpad(_col(year).cast("string"), 4, "0")), F.lit(False)
    )
