"""Column functions for text cells, ids and names (all JVM-side expressions)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "missing" (the pandas CSV/HTML reader's default set).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Unicode white space as Python's str.strip() removes it: tab, line feed,
# vertical tab, form feed, carriage return, the separators U+001C-U+001F,
# space, U+0085, no-break space U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")

_NON_ALNUM = re.compile(r"[\W_]+")

TEAM_ID_PATTERN = r"/en/squads/([0-9a-f]{8})/"
PLAYER_ID_PATTERN = r"/en/players/([0-9a-f]{8})/"


def missing_tokens() -> Column:
    return F.array(*[F.lit(t) for t in MISSING_TOKENS])


def trim_unicode(c: Column) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def null_if_missing(c: Column) -> Column:
    """NULL when the text is one of the missing-value tokens."""
    return F.when(~F.array_contains(missing_tokens(), c), c)


def clean_cell(c: Column) -> Column:
    """Missing tokens become NULL; the rest is trimmed of Unicode white space."""
    return F.when(~F.array_contains(missing_tokens(), c), trim_unicode(c))


def column_name(label: str) -> str:
    """Output column name for a label: runs of non-alphanumerics become '_'."""
    return _NON_ALNUM.sub("_", label).strip("_")


def first_id(href: Column, pattern: str = TEAM_ID_PATTERN) -> Column:
    """The first id captured by ``pattern`` in ``href``, NULL when none."""
    return F.nullif(F.regexp_extract(href, pattern, 1), F.lit(""))


def slugify(name: Column) -> Column:
    """URL slug: each space becomes a hyphen and nothing else changes."""
    return F.replace(name, F.lit(" "), F.lit("-"))


def club_url(base: str, team_id: Column, season: str, name: Column) -> Column:
    """``<base>/en/squads/<id>/<season>/<slug>-Stats``."""
    return F.concat(F.lit(base + "/en/squads/"), team_id, F.lit("/" + season + "/"),
                    slugify(name), F.lit("-Stats"))


def url_team_id(url: Column) -> Column:
    """The team id in a club page address, NULL for other pages."""
    return first_id(url, TEAM_ID_PATTERN)
