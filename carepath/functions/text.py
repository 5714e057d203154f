"""Scalar Column expressions for cleaning extract text.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII white space, the
# information separators 0x1C-0x1F, NEL, no-break space and the Unicode spaces.
_WS = (r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# A number as text: optional sign, digits with at most one point, optional exponent.
NUMBER_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_SHAPE = r"^[+-]?\d+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(_col(c), f"^{_WS}+|{_WS}+$", "")


def drop_non_ascii(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), r"[^\x{00}-\x{7f}]", "")


def clean_text(c: Column | str, ascii_only: bool = True) -> Column:
    """Strip white space, then delete every non-ASCII character."""
    out = strip_ws(c)
    return drop_non_ascii(out) if ascii_only else out


def parse_timestamp(c: Column | str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` (zero padded) as TIMESTAMP_NTZ; anything else is null.

    The text is cleaned first.  An impossible date (Feb 30) is null instead of an error,
    and no session time zone or daylight-saving shift can move the wall-clock value.
    """
    t = clean_text(c)
    return F.when(t.rlike(TIMESTAMP_SHAPE), t.try_cast("timestamp_ntz"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def stay_hours(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours; zero when either side is null; negative stays kept."""
    return F.coalesce(micros_between(start, end) / F.lit(3_600_000_000.0), F.lit(0.0))


def strip_marker_prefix(c: Column | str, marker: str = "å") -> Column:
    """Remove up to three leading marker characters (location and department names)."""
    return F.regexp_replace(_col(c), f"^{marker}{{1,3}}", "")


def is_numeric_text(c: Column | str, kind: str = "float") -> Column:
    """Does the text read as a number (``float``) or an integer (``int``)."""
    return _col(c).rlike(INTEGER_SHAPE if kind == "int" else NUMBER_SHAPE)


def first_token(c: Column | str) -> Column:
    """Text before the first space when the value is longer than four characters."""
    c = _col(c)
    return F.when(F.length(c) > 4, F.substring_index(c, " ", 1))


# The twenty five-year age band labels of the extract, in band order.
AGE_BANDS = [f"{lo} <= x < {lo + 5}" for lo in range(0, 95, 5)] + ["95 <= x <= 100"]


def age_band_code(c: Column | str) -> Column:
    """0-based position of the label among AGE_BANDS, exact match; -1 otherwise."""
    bands = F.array(*[F.lit(b) for b in AGE_BANDS])
    return (F.coalesce(F.array_position(bands, _col(c)), F.lit(0)) - 1).cast("int")


def sex_code(c: Column | str) -> Column:
    """Trimmed, upper-cased ``M`` gives 0 and ``K`` gives 1; anything else null."""
    s = F.upper(strip_ws(c))
    return F.when(s == "M", F.lit(0)).when(s == "K", F.lit(1)).cast("int")


def map_values(c: Column | str, mapping: dict) -> Column:
    """Look a stripped, upper-cased value up in a small fixed mapping."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.upper(strip_ws(c)))


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter; lower the rest.

    Each character is paired with the one before it (an empty text before the
    first), so the text is split once per row, not once per character.  Uses
    array lambdas, so apply it to dimension columns or literals, not to a fact
    table.
    """
    chars = F.split(_col(c), "")
    before = F.concat(F.array(F.lit("")), F.slice(chars, 1, F.greatest(F.size(chars) - 1, F.lit(0))))
    fixed = F.zip_with(
        chars, before,
        lambda ch, prev: F.when(prev.rlike(r"^\p{L}$"), F.lower(ch)).otherwise(F.upper(ch)))
    return F.when(_col(c).isNotNull(), F.array_join(fixed, ""))


def code_shape(c: Column | str) -> dict[str, Column]:
    """What a text looks like, white space at its ends and case aside: the start of a
    diagnosis code, a full code (``K45`` or ``K45.1``), or a range of blocks (``C15 - C26``)."""
    t = F.upper(strip_ws(c))
    return {"code_start": t.rlike("^[A-Z][0-9]{2}"),
            "full_code": t.rlike(r"^[A-Z][0-9]{2}(\.[A-Z0-9]{1,4})?$"),
            "block_range": F.replace(t, F.lit(" "), F.lit("")).rlike("^[A-TV-Z][0-9]{2}[-\u2013][A-TV-Z][0-9]{2}$")}
