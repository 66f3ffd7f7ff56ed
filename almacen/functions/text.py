"""Text rules of the shop: address patterns and channel normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's address rule as it takes effect: the character before the
# top-level domain is any character, so ``a@localhost`` passes.
EMAIL_LENIENT = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+.[A-Za-z]{2,}$"
# The same rule with a literal dot before the top-level domain.
EMAIL_STRICT = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

# Channels the shop sells through, after normalisation.
KNOWN_CHANNELS = ("web", "store", "app")


def matches_email(c: Column, strict: bool = False) -> Column:
    """Whole-text, case-sensitive match of the address rule; NULL stays NULL."""
    return c.rlike(EMAIL_STRICT if strict else EMAIL_LENIENT)


def normalize_channel(c: Column) -> Column:
    """Trim surrounding white space and lower-case; empty text becomes NULL."""
    t = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(t != "", t)


def normalize_email(c: Column) -> Column:
    """Trimmed, lower-cased address used to link identities; empty is NULL."""
    return normalize_channel(c)
