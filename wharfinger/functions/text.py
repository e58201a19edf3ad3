"""Parsers for IDs, amounts and email addresses in vendor strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wharfinger.functions.sql import if_matches


def id_token(text: str, position: int) -> Column:
    """Extract a ``_``-separated token by 1-based position (negative counts from the end); empty if out of range."""
    # Avoid split_part, which would compile a regex for every row.
    return F.expr(
        f"nvl2({text}, ifnull(try_element_at(split({text}, '_'), {position}), ''), NULL)"
    )


def amount(text: str) -> Column:
    """Parse a plain amount such as ``-1200.5`` as a decimal. Other formats, such as decimal commas, return null."""
    return F.expr(if_matches(text, r"-?\d{1,15}(\.\d\d?)?", text)).cast("decimal(18,2)")


def email_address(text: str) -> Column:
    """Trim and lowercase an email address. Placeholders without an ``@`` return null."""
    return F.expr(f"if(contains({text}, '@'), lower(trim({text})), NULL)")
