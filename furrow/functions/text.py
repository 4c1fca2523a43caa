"""Column expressions for the text fields of the landed feeds.

Every feed carries numbers as display text ('16,760', '-', '', 'n/a'), dates as parts, and package
descriptions such as 'spring(10kg(net 3 heads))'.  These helpers turn them into typed columns with
JVM-side expressions only, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Package units recognised after a quantity, in the order they are tried.
UNIT_WORDS = ("kg", "g", "ea", "head", "bunch", "net", "box", "bag")
# A whole number or decimal, not part of a longer one, and the unit behind it.
_QUANTITY = r"(?<![0-9.])(?<amount>[0-9]+(?:\.[0-9]+)?) *(?<unit>%s)" % "|".join(UNIT_WORDS)

# Labels of the two aggregate rows mixed into the daily price feed.
AGGREGATE_LABELS = ("average", "normal_year")

# Parts of a series caption 'stage > category > item > variety > grade > unit', in order.
CAPTION_FIELDS = ("trade_stage", "category", "item", "variety", "grade", "unit_raw")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c) -> Column:
    """Display text to a double: thousands separators and blanks removed; '-', empty and junk give NULL."""
    cleaned = F.regexp_replace(_col(c).cast("string"), r"[,\s]", "")
    return F.when(cleaned.rlike(_NUMBER), cleaned.try_cast("double"))


def trimmed_number(c) -> Column:
    """Trimmed text read as a number; blank or invalid gives NULL (no separator removal)."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def no_trade_flag(c) -> Column:
    """True exactly when the trimmed text is '-', false otherwise (NULL text included)."""
    return F.coalesce(F.trim(_col(c)) == F.lit("-"), F.lit(False))


def date_from_parts(yyyy, regday) -> Column:
    """Date from a year text and an 'MM/dd' day text; invalid gives NULL."""
    return F.try_to_date(F.concat_ws("/", F.trim(_col(yyyy)), F.trim(_col(regday))), "yyyy/MM/dd")


def variety_of(kind) -> Column:
    """Text before the first '(' of a kind name, trimmed."""
    return F.trim(F.substring_index(_col(kind), "(", 1))


def unit_text_of(kind) -> Column:
    """What stands between the first '(' and the last ')' of a kind name; NULL without such a pair."""
    kind = _col(kind)
    opening = F.instr(kind, "(")
    closing = F.length(kind) + 1 - F.instr(F.reverse(kind), ")")
    return F.when((opening > 0) & kind.contains(")") & (closing > opening),
                  F.substring(kind, opening + 1, closing - opening - 1))


def _quantity_part(unit_text, part: int) -> Column:
    found = F.regexp_extract(_col(unit_text), _QUANTITY, part)
    return F.when(found != "", found)


def unit_qty_of(unit_text) -> Column:
    """Quantity of the first number directly followed by a known unit word; NULL when there is none."""
    return _quantity_part(unit_text, 1).cast("double")


def unit_base_of(unit_text) -> Column:
    """Unit word that follows the first quantity; NULL when there is none."""
    return _quantity_part(unit_text, 2)


def caption_parts(caption) -> dict[str, Column]:
    """Split a '>'-separated caption into its six named parts (missing parts NULL) and a field count."""
    parts = F.transform(F.split(_col(caption), ">"), lambda x: F.trim(x))
    out = {name: F.get(parts, i) for i, name in enumerate(CAPTION_FIELDS)}
    out["field_count"] = F.size(parts).cast("bigint")
    return out
