"""Predicates and code mappings of the news-event domain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# CAMEO quad classes, 1 to 4.
QUAD_CLASS_LABELS = {
    1: "Verbal Cooperation",
    2: "Material Cooperation",
    3: "Verbal Conflict",
    4: "Material Conflict",
}

# The nine actor types of the interaction matrix.
ACTOR_TYPES = ("GOV", "MIL", "REB", "OPP", "COP", "MED", "BUS", "CVL", "NGO")

UNCLASSIFIED = "Unclassified"


def is_conflict(score: Column | str = "goldsteinscale") -> Column:
    """A Goldstein score below zero is a conflict; zero counts as cooperative."""
    s = F.col(score) if isinstance(score, str) else score
    return s < F.lit(0.0)


def location_country(location: Column | str) -> Column:
    """Country of a ``#``-delimited location record: the first ``#XX#`` of two capitals.

    Returns the empty string when the record holds no such field.
    """
    loc = F.col(location) if isinstance(location, str) else location
    return F.regexp_extract(loc, "#([A-Z]{2})#", 1)


def classify_region(code: Column | str, groups: Sequence[tuple[str, Sequence[str]]],
                    default: str = UNCLASSIFIED) -> Column:
    """Map a code to the first group that lists it, else ``default`` (null included).

    ``groups`` is an ordered list of ``(label, codes)``.  This is the in-line
    alternative to a lookup join, for a short fixed mapping known up front.
    """
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for label, codes in groups:
        cond = c.isin(list(codes))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
