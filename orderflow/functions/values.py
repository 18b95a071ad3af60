"""Value formats used by the entity schemas.

* Money is text such as ``$6.77``: ``$``, ASCII digits, optionally ``.`` and
  one or two digits. It converts to ``decimal(18,2)`` and back.
* Order creation times are epoch milliseconds as decimal text.
* Item lists are text such as ``[1000017, 1000230]``.

Patterns end with the end-of-input anchor (backslash z): Java's ``$`` would
also accept a trailing line break.

Every conversion is total: bad input gives NULL (or an invalid flag), never a
failed job, so it is safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_PATTERN = r"^\$[0-9]+(\.[0-9]{1,2})?\z"

# Zero or more unsigned ASCII-digit integers in brackets, comma separated,
# with optional blanks around each element. The quantifiers are possessive: they
# never step back, so the match of a long list needs no deep stack.
ITEM_LIST_PATTERN = r"^\[(?: *+[0-9]++ *+(?:, *+[0-9]++ *+)*+)?\]\z"

# Customer and seller ids: two digits, three digits, four digits.
ENTITY_ID_PATTERN = r"^[0-9]{2}-[0-9]{3}-[0-9]{4}\z"

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def parse_money(text: Column) -> Column:
    """Dollar text to decimal(18,2); NULL unless it matches ``MONEY_PATTERN`` and fits."""
    return F.when(text.rlike(MONEY_PATTERN), F.substring(text, 2, 2147483647).try_cast(MONEY_TYPE))


def format_money(amount: Column) -> Column:
    """decimal to ``$`` text with exactly two decimals and no separators."""
    return F.when(amount.isNotNull(), F.concat(F.lit("$"), amount.cast(MONEY_TYPE).cast("string")))


def parse_epoch_ms(text: Column) -> Column:
    """Epoch-millisecond text to a timestamp; NULL for anything but digits in range."""
    ms = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def format_epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts).cast("string")


def timestamp_ntz_to_epoch_ms(ts_ntz: Column) -> Column:
    """A wall-clock timestamp read as UTC, as epoch milliseconds (independent of session zone)."""
    days = F.datediff(F.to_date(ts_ntz), F.lit("1970-01-01").cast("date")).cast("bigint")
    ms_of_day = (
        F.hour(ts_ntz).cast("bigint") * 3600000
        + F.minute(ts_ntz).cast("bigint") * 60000
        + F.floor(F.extract(F.lit("SECOND"), ts_ntz) * 1000).cast("bigint")
    )
    return days * 86400000 + ms_of_day


def item_list_ok(items: Column) -> Column:
    """True when the list matches ``ITEM_LIST_PATTERN`` and every id fits in 32 bits."""
    elements = _raw_elements(items)
    # Up to nine digits always fit, so that few lists are split to find out.
    fits = ~items.rlike("[0-9]{10}") | (F.size(F.array_compact(elements)) == F.size(elements))
    return F.coalesce(items.rlike(ITEM_LIST_PATTERN) & fits, F.lit(False))


def _raw_elements(items: Column) -> Column:
    """Digits between commas as array<int>; an element too large for 32 bits becomes NULL."""
    inner = F.translate(items, "[] ", "")
    return F.when(inner == F.lit(""), F.array().cast("array<int>")).otherwise(
        F.split(inner, ",").try_cast("array<int>"))


def item_list(items: Column) -> Column:
    """The list's product ids as array<int>; NULL when it does not parse."""
    return F.when(item_list_ok(items), _raw_elements(items))


def strip_brackets(items: Column) -> Column:
    return F.translate(items, "[]", "")
