"""``;``-separated list fields of the document annotations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_tokens(value: Column | str, sep: str = ";") -> Column:
    """Split a packed list into its non-empty tokens, kept exactly as written.

    No trimming and no case folding: ``' x'`` and ``'X'`` stay distinct from
    ``'x'``.  A null list gives a null array, which ``explode`` skips.
    """
    v = F.col(value) if isinstance(value, str) else value
    pattern = "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep
    return F.filter(F.split(v, pattern, -1), lambda t: t != F.lit(""))
