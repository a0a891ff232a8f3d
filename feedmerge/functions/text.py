"""Text rules: null spellings, candidate display names, referring hosts, contact keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmerge.functions.instants import NULL_SPELLINGS


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def null_if_spelled(x: Column | str, spellings: tuple[str, ...] = NULL_SPELLINGS) -> Column:
    """NULL for the exact texts 'None', 'nan', '' (and NULL); any other text unchanged."""
    c = _c(x)
    return F.when(~c.isin(*spellings), c)


# Runs of cased letters (Unicode Lu, Ll, Lt) and runs of everything else.
_CASED_RUNS = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"


def title_case(x: Column | str) -> Column:
    """Capitalise the first letter of every run of cased letters, lower-case the rest.

    Letters after hyphens, apostrophes, digits and spaces start a new run, so
    "o'neil" becomes "O'Neil" and "a1b" becomes "A1B".
    """
    runs = F.regexp_extract_all(_c(x), F.lit(_CASED_RUNS), 0)
    return F.array_join(
        F.transform(runs, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        "",
    )


def display_name(first: Column | str, last: Column | str) -> Column:
    """Candidate display name.

    ``first + ' ' + last`` when both are non-empty, ``last`` when only it is, and ''
    when the last name is empty (even with a first name).  Then one left-to-right pass
    turns each pair of spaces into one (three spaces give two), then title case.
    NULL and '' count as empty.
    """
    f, l = _c(first), _c(last)
    f_ok = f.isNotNull() & (f != "")
    l_ok = l.isNotNull() & (l != "")
    joined = (
        F.when(f_ok & l_ok, F.concat(f, F.lit(" "), l))
        .when(l_ok, l)
        .otherwise(F.lit(""))
    )
    # Java's replace is one non-overlapping left-to-right pass, like Python's str.replace.
    return title_case(F.replace(joined, F.lit("  "), F.lit(" ")))


def strip_blanks(x: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode blanks included."""
    return F.regexp_replace(_c(x), r"(?U)^\s+|\s+$", "")


def referring_host(site: Column | str) -> Column:
    """Host of a referring site: trimmed, scheme removed, cut at '/', '?' or '#', lower-cased.

    '(none)' when the site is NULL or empty after trimming.
    """
    t = strip_blanks(site)
    no_scheme = F.regexp_replace(t, r"^[^/?#]*?://", "")
    host = F.lower(F.regexp_extract(no_scheme, r"^([^/?#]*)", 1))
    return F.when(t.isNull() | (t == ""), F.lit("(none)")).otherwise(host)


def normalized_email(email: Column | str) -> Column:
    """Trimmed, lower-cased email; NULL for NULL, 'None', 'nan' and empty results."""
    e = F.lower(strip_blanks(null_if_spelled(email)))
    return F.when(e != "", e)


def normalized_phone(phone: Column | str, min_digits: int = 7) -> Column:
    """Digits of a phone number, NULL unless at least ``min_digits`` remain."""
    d = F.regexp_replace(null_if_spelled(phone), r"[^0-9]", "")
    return F.when(F.length(d) >= min_digits, d)
