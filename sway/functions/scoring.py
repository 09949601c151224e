"""Scoring rules that judge whether a business's rating followed a review.

All rules are plain column expressions, so they run inside whole-stage code
generation.  Let ``r`` be a review's stars, ``b`` the business's mean rating
"before" the review and ``a`` the mean "after" it.

Period score (``review_score``)::

    closeness = clamp((0.7 - |a - r|) / 0.5, 0, 1)
    trend     = [|a - r| < 0.2]          if |b - r| < 0.2
                [(a - r) (b - r) <= 0]   else
    score     = 0.5 * trend + 0.5 * closeness

The influence study stores means, buffers and scores as 32-bit floats, and
the 0.2 edge is decided in that width: 4.2 is within 0.2 of 4 as a float but
not as a double.  The rules therefore round the means and the buffer to
float before comparing, and compute the score in float.  A score is reported
as the shortest decimal of its float, the value the study's hand-off files
carry: 0.5 + 0.5 * 0.4 in float is 0.69999999, which reads back as 0.7.

Neighbour hit (``neighbour_hit``), with ``w = 0.1``: 1 when the mean rose
past the review (``b + w < r`` and ``b + w < a``), fell past it
(``b > r + w`` and ``b > a + w``), or ended level with it (``|a - r| <= w``).
Means of ten integers can differ by exactly 0.1, so every difference is
rounded to 9 decimals before it is compared with ``w``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_float32(c) -> Column:
    """Round a double to the nearest 32-bit float and widen it back."""
    return _col(c).cast("float").cast("double")


def float_decimal(c) -> Column:
    """A value rounded to 32-bit float, as the double of its shortest decimal."""
    return _col(c).cast("float").cast("string").cast("double")


def _f32_lit(x: float) -> Column:
    return F.lit(float(x)).cast("float")


def trend(stars, before, after, buffer: float = 0.2) -> Column:
    """1 when the mean reached or crossed the review, or stayed level with it; null if a value is."""
    r, b, a = _col(stars).cast("double"), as_float32(before), as_float32(after)
    level = _f32_lit(buffer).cast("double")
    # Before and after lie on different sides of the review when these differences differ in sign.
    crossed = (a - r) * (b - r) <= 0
    return F.when(F.abs(b - r) < level, F.abs(a - r) < level).otherwise(crossed).cast("int")


def closeness(stars, after) -> Column:
    """``(0.7 - |after - stars|) / 0.5``, kept within 0 and 1; null if a value is."""
    gap = as_float32(F.abs(as_float32(after) - _col(stars)))
    share = F.least(F.greatest((F.lit(0.7) - gap) / F.lit(0.5), F.lit(0.0)), F.lit(1.0))
    return F.when(gap.isNotNull(), float_decimal(share))


def review_score(trend_col, closeness_col, weight: float = 0.5) -> Column:
    """``weight * trend + (1 - weight) * closeness``, computed in 32-bit float."""
    w = _f32_lit(weight)
    t = _col(trend_col).cast("float")
    c = _col(closeness_col).cast("float")
    return float_decimal(w * t + (F.lit(1.0).cast("float") - w) * c)


def neighbour_hit(stars, before, after, within: float = 0.1, digits: int = 9) -> Column:
    """1 when the neighbouring means moved past the review or matched it."""
    r = _col(stars).cast("double")
    b = _col(before)
    a = _col(after)
    w = F.lit(float(within))

    def rd(x):
        return F.round(x, digits)

    rose = (rd(r - b) > w) & (rd(a - b) > w)
    fell = (rd(b - r) > w) & (rd(b - a) > w)
    level = rd(F.abs(a - r)) <= w
    return (rose | fell | level).cast("int")
