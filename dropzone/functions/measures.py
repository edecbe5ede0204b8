"""Column expressions shared by the jobs.

All of them are built from Spark SQL built-ins, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or exponent decimal number: optional sign, digits with an optional
# decimal point (or a leading point), optional exponent.  "NaN", "Infinity",
# decimal commas and thousands separators are not numbers here.  The last group
# matches only at the very end, where "$" would also allow a line break; it needs
# no backslash, so the pattern can stand in SQL text.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?(?![^x]|x)"

BOT_NAME = "ai_bot"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def measure(c: Column | str) -> Column:
    """Read a stats measure: the text trimmed of spaces as a double.

    Null, empty, ``NA``, ``NaN``, decimal commas and any other text that is not
    a plain or exponent decimal number become null.  Negative values are kept;
    callers decide whether a negative sentinel is usable.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def walk_per_ride(ride: Column | str, walk: Column | str) -> Column:
    """Vehicle spawn factor: metres walked per metre ridden.

    Defined only when both distances are present, finite and above zero;
    otherwise null (never rode, never walked, negative sentinel, missing).
    """
    r, w = _col(ride), _col(walk)
    inf = F.lit(float("inf"))
    usable = (r > 0) & (w > 0) & (r < inf) & (w < inf)
    return F.when(usable, w / r)


def ratio_label(x: Column | str, digits: int = 2) -> Column:
    """Histogram label of a ratio: half-up rounding to ``digits`` decimals.

    ``format_string`` rounds the shortest decimal text of the double half-up
    (0.125 -> 0.13, 1.005 -> 1.01) and never uses an exponent or separators.
    A missing value is labelled ``NA``.
    """
    c = _col(x)
    return F.when(c.isNull(), F.lit("NA")).otherwise(F.format_string(f"%.{digits}f", c))


def angle_label_from_text(text: Column | str) -> Column:
    """Whole-degree label of an angle written as text.

    The trimmed text is rounded half-up exactly as written (decimal
    arithmetic, so 359.49 -> 359 and 359.5 -> 360); ``NA``, missing and
    non-numeric text give ``NA``.  0 and 360 stay separate labels.
    """
    t = F.trim(_col(text))
    whole = t.try_cast("decimal(38,0)")
    return F.when(t.rlike(NUMBER_PATTERN) & whole.isNotNull(), whole.cast("string")).otherwise(F.lit("NA"))


def area_bin(x: Column | str, y: Column | str, extent: Column | str, grid: Column | str) -> Column:
    """Row-major map area 1..grid^2 of a point, bottom-left first.

    Null when a coordinate or the map extent is missing or the point lies off
    the square map ``0 <= x, y < extent``.
    """
    x, y, extent, grid = _col(x), _col(y), _col(extent), _col(grid)
    cell = extent / grid
    on_map = (x >= 0) & (x < extent) & (y >= 0) & (y < extent)
    return F.when(on_map, (F.floor(y / cell) * grid + F.floor(x / cell) + 1).cast("int"))


def area_number(label: Column | str) -> Column:
    """Number of an area label: exactly ``Bin 7`` gives 7; anything else, a final line break included, gives null."""
    c = _col(label)
    return F.when(c.rlike(r"^Bin [1-9][0-9]*\z"), F.substr(c, F.lit(5)).try_cast("int"))


def bearing_degrees(kx: Column | str, ky: Column | str, vx: Column | str, vy: Column | str) -> Column:
    """Direction from killer to victim in degrees, counter-clockwise from +x, in [0, 360).

    Coincident points give 0; any missing coordinate gives null.
    """
    a = F.degrees(F.atan2(_col(vy) - _col(ky), _col(vx) - _col(kx)))
    return F.when(a < 0, a + 360.0).otherwise(a)


def whole_degree(angle: Column | str) -> Column:
    """Half-up rounding of a computed angle to a whole degree (359.5 -> 360)."""
    return F.floor(_col(angle) + 0.5).cast("int")


def distance_cm(kx: Column | str, ky: Column | str, vx: Column | str, vy: Column | str) -> Column:
    """Straight-line killer-victim distance in centimetres, as positions are."""
    dx = _col(vx) - _col(kx)
    dy = _col(vy) - _col(ky)
    return F.sqrt(dx * dx + dy * dy)


def distance_m(kx: Column | str, ky: Column | str, vx: Column | str, vy: Column | str) -> Column:
    """Straight-line killer-victim distance in metres."""
    return distance_cm(kx, ky, vx, vy) / 100.0


def cause_key(c: Column | str) -> Column:
    """Normalised cause of death: trimmed of spaces and lower-cased."""
    return F.lower(F.trim(_col(c)))


def name_key(c: Column | str) -> Column:
    """Spelling-insensitive player handle: spaces trimmed, simple lower case.

    ``lower`` maps two capitals in more than the simple way: a word-final sigma,
    and an I with a dot, which becomes two characters.
    """
    return F.lower(F.translate(F.trim(_col(c)), "\u03a3\u0130", "\u03c3i"))


def phase(time_s: Column | str, seconds: int = 300) -> Column:
    """Match phase of a time offset: 0 for the first ``seconds`` seconds."""
    return F.floor(_col(time_s) / seconds).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp; sessions run in UTC."""
    return F.to_date(_col(ts))


def parse_match_date(text: Column | str) -> Column:
    """Match start written as ``YYYY-MM-DDTHH:MM:SS+0000``, as a timestamp."""
    return F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))
