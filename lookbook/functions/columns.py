"""Column expressions shared by the plans, including UTC time helpers.

All are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COPPER_PER_GOLD = 10000
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Item flags that make an item untradeable (account bound or soulbound on pickup).
UNTRADEABLE_FLAGS = ["AccountBound", "SoulbindOnAcquire"]

# Equipment types whose items unlock a skin, and the type of mini items.
EQUIPMENT_TYPES = ["Armor", "Weapon", "Back"]
MINI_TYPE = "MiniPet"
# Types a report covers when the caller gives none.
DEFAULT_REPORT_TYPES = ["Armor", "Back", "Weapon", "MiniPet"]
# Price styles a report knows; any other value means raw copper.
PRICE_STYLES = ["rounded", "decimal", "raw"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def flag_untradeable(flags="flags") -> Column:
    """True exactly when the flag list holds an untradeable flag.

    A null or empty list, or one with only other flags, gives false.
    """
    wanted = F.array(*[F.lit(f) for f in UNTRADEABLE_FLAGS])
    return F.coalesce(F.arrays_overlap(_c(flags), wanted), F.lit(False))


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.floor(F.unix_micros(_c(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR
    return F.timestamp_micros(micros.cast("long"))


def copper_to_gold_rounded(copper) -> Column:
    """Whole gold, halves to the even number; exact via decimals."""
    gold = _c(copper).cast("decimal(38,0)") / F.lit(COPPER_PER_GOLD).cast("decimal(38,0)")
    return F.bround(gold, 0).cast("long")


def copper_to_gold_decimal(copper) -> Column:
    """Fractional gold as a double."""
    return _c(copper) / F.lit(float(COPPER_PER_GOLD))


def convert_price(copper, style) -> Column:
    """Convert copper by a style: rounded, decimal, anything else raw. Returns double."""
    style = F.lit(style) if isinstance(style, str) and style in PRICE_STYLES else _c(style)
    return (
        F.when(style == "rounded", copper_to_gold_rounded(copper).cast("double"))
        .when(style == "decimal", copper_to_gold_decimal(copper))
        .otherwise(_c(copper).cast("double"))
    )


def text_or_none(col) -> Column:
    """Value as text, with a null written as ``None``."""
    return F.coalesce(_c(col).cast("string"), F.lit("None"))


def pair_label(left, right) -> Column:
    """``left / right`` display label."""
    return F.concat(text_or_none(left), F.lit(" / "), text_or_none(right))


# Characters that are special in HTML and their escapes, ampersand first.
MARKUP_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&#34;"), ("'", "&#39;")]


def escape_markup(col) -> Column:
    """Escape the five HTML-special characters in one pass; null stays null.

    The ampersand is replaced first, so escapes added later are not escaped again.
    """
    out = _c(col)
    for raw, escaped in MARKUP_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def split_list(col) -> Column:
    """Comma-separated list as an array, untrimmed and case as typed."""
    return F.split(_c(col), ",", -1)


def parse_id_array(body) -> Column:
    """Parse a body that is exactly a JSON array of integers, else null.

    Objects, HTML, truncated text, non-integers and null elements give null.
    """
    text = F.trim(_c(body))
    arr = F.from_json(text, "array<bigint>")
    ok = text.startswith("[") & text.endswith("]") & F.forall(arr, lambda x: x.isNotNull())
    return F.when(ok, arr)
