"""Scalar column expressions for loosely typed field input.

Field tablets send text where numbers are expected, pad values with Unicode
spaces and byte-order marks, and use JavaScript number formatting in ids. These
helpers turn such values into typed Spark columns with built-in functions only,
so every expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Leading or trailing white space: ASCII white space, every Unicode separator
# (spaces, line and paragraph separators) and the byte-order mark.
EDGE_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"

# A decimal literal with optional sign, fraction and exponent. Blanks, booleans,
# hex, NaN and Infinity do not match.
DECIMAL_LITERAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# ISO-8601 date-time ending in a numeric UTC offset such as +02:00, -0530 or +05.
OFFSET_SUFFIX = r"^.*[T ]\d{2}:\d{2}(:\d{2}(\.\d*)?)?([+-])(\d{2}):?(\d{2})?$"

# An ISO-8601 date, or date-time with an optional zone.
ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d*)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"

MAX_INT = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces and BOMs."""
    return F.regexp_replace(_col(c).cast("string"), EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """Whether text is empty or only white space (an anchored match stops early)."""
    return _col(c).rlike(r"^[\s\p{Z}\x{FEFF}]*$")


def clean_text(c: Column | str) -> Column:
    """The value as text, edges trimmed, with an empty result as null."""
    return F.nullif(strip_edges(c), F.lit(""))


def loose_number(c: Column | str) -> Column:
    """A finite double from a JSON number or numeric text, else null."""
    s = strip_edges(c)
    number = s.try_cast("double")
    return F.when(s.rlike(DECIMAL_LITERAL) & (F.abs(number) < float("inf")), number)


def loose_json(c: Column | str) -> Column:
    """JSON text as a variant, null if it is not JSON; of repeated members the last one counts.

    Spark takes the rule for repeated members from the session, so it is set there.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Text as given, with only the empty string turned into null."""
    return F.nullif(_col(c).cast("string"), F.lit(""))


def shortest_decimal(c: Column | str) -> Column:
    """Decimal text without trailing fractional zeros: 1.50 -> 1.5, 10.00 -> 10."""
    s = _col(c).cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", "")
    return F.when(s.contains("."), trimmed).otherwise(s)


def iso_utc_millis(c: Column | str) -> Column:
    """A UTC timestamp as ISO-8601 text with milliseconds and a Z suffix."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def parse_iso_utc(c: Column | str) -> Column:
    """Read ISO-8601 date or date-time text as a UTC timestamp_ntz.

    Text without a zone is taken as UTC; a Z suffix is UTC; a numeric offset is
    applied. Unreadable or impossible dates give null. The result does not depend
    on the session time zone.
    """
    s = strip_edges(c)
    wall = s.try_cast("timestamp_ntz")
    sign = F.regexp_extract(s, OFFSET_SUFFIX, 3)
    hours = F.regexp_extract(s, OFFSET_SUFFIX, 4).try_cast("int")
    minutes = F.coalesce(F.regexp_extract(s, OFFSET_SUFFIX, 5).try_cast("int"), F.lit(0))
    factor = F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1))
    shift = F.make_dt_interval(F.lit(0), hours * factor, minutes * factor, F.lit(0))
    return F.when(s.rlike(ISO_SHAPE), F.when(sign == "", wall).otherwise(wall - shift))


def alias_value(v: Column, *paths: str) -> Column:
    """First present, non-null raw value among case aliases of a variant member.

    Each path is a key of the record object; keys are matched with their exact
    case. The result is the member as text (numbers in their text form).
    """
    return F.coalesce(*[F.try_variant_get(v, f"$.{p}", "string") for p in paths])


def null_sort(c: Column | str) -> Column:
    """Sort key that places a null sort value last among integers."""
    return F.coalesce(_col(c), F.lit(MAX_INT))


def normalized_username(c: Column | str) -> Column:
    """Lower-cased username with every character outside A-Z, a-z, 0-9 removed."""
    return F.lower(F.regexp_replace(_col(c), r"[^A-Za-z0-9]", ""))


def first_forwarded_address(c: Column | str) -> Column:
    """The text before the first comma, trimmed; null when empty or null."""
    return F.nullif(F.trim(F.split_part(_col(c), F.lit(","), F.lit(1))), F.lit(""))


MICROS_PER_DAY = 86_400_000_000


def utc_instant(c: Column | str) -> Column:
    """A UTC wall-clock timestamp_ntz as an instant (timestamp), exactly.

    Event-time operators (watermarks, time windows) need instants; the data
    set stores UTC wall clock without a zone. The conversion is field
    arithmetic, so it never depends on the session time zone.
    """
    w = _col(c)
    days = F.datediff(F.to_date(w), F.lit("1970-01-01").cast("date")).cast("bigint")
    secs = F.hour(w) * 3600 + F.minute(w) * 60
    micros = (days * 86400 + secs) * 1_000_000 + (F.date_part(F.lit("SECOND"), w) * 1_000_000).cast("bigint")
    return F.timestamp_micros(micros)


def utc_wall_clock(c: Column | str) -> Column:
    """An instant as UTC wall-clock timestamp_ntz, exactly (inverse of utc_instant)."""
    m = F.unix_micros(_col(c))
    days = F.floor(m / MICROS_PER_DAY)
    rem = m - days * MICROS_PER_DAY
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(rem / 3_600_000_000).cast("int"),
        F.floor((rem % 3_600_000_000) / 60_000_000).cast("int"),
        ((rem % 60_000_000) / F.lit(1_000_000)).cast("decimal(16,6)"))
