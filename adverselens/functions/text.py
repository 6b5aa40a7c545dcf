"""Text column functions for drug names and codes.

All patterns are Java regular expressions evaluated inside the JVM.  The
flag group ``(?U)`` makes ``\\s``, ``\\d`` and ``\\b`` Unicode-aware, ``(?d)``
keeps ``.`` matching every character but ``\\n`` and ``(?i)`` ignores case.
``\\s`` under ``(?U)`` misses the separators U+001C..U+001F, which count as
white space for stripping, so they are added to every white-space class.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for stripping: Unicode White_Space plus the four separators.
WS = r"[\s\x1c-\x1f]"

# The same characters as a set for btrim: tab to carriage return, the four
# information separators, space, next line, no-break space, ogham space mark,
# en quad to hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
            + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000")

# Units that may follow a dose number.
DOSE_UNITS = ["mg", "mcg", "ug", "g", "ml", "l", "iu", "u", "unit", "units", "%", "mmol", "meq",
              "billion", "million", "ppm", "ppb", "mg/ml", "mg/dl", "mcg/ml"]

# Route, form and release words that must stand as whole words.
ROUTE_WHOLE_WORDS = ["iv", "im", "sc", "sq", "cap", "tab", "er", "xr", "sr", "dr", "ir", "cr"]

# Route and form words matched as word prefixes ("gelatin" starts with "gel").
ROUTE_PREFIXES = ["oral", "intravenous", "intramuscular", "subcut", "topical", "inhal", "patch",
                  "transdermal", "rectal", "vaginal", "ophthalmic", "otic", "nasal", "sublingual",
                  "buccal", "tablet", "capsule", "solution", "powder", "cream", "ointment", "gel",
                  "lotion", "spray", "drop", "suppository", "injection", "infusion"]

# Words that, followed by any one character and "release", name a release form.
RELEASE_WORDS = ["extended", "immediate", "controlled", "delayed", "modified"]

# Salt and hydrate words, matched as whole words.
SALT_WORDS = ["hydrochloride", "hcl", "sodium", "potassium", "calcium", "acetate", "sulfate",
              "sulphate", "phosphate", "citrate", "gluconate", "maleate", "fumarate", "succinate",
              "tartrate", "bromide", "chloride", "nitrate", "mesylate", "tosylate", "besylate",
              "malate", "oxalate", "pamoate", "embonate", "dihydrate", "monohydrate", "anhydrous",
              "crystalline"]

# Trailing punctuation left behind once words are cut.
TRAILING_PUNCT = ",;:-()[]"


def _alt(words: list[str]) -> str:
    return "|".join(re.escape(w) for w in words)


DOSE_PATTERN = rf"(?iUd){WS}+\d+(?:\.\d+)?{WS}*(?:{_alt(DOSE_UNITS)}).*"
ROUTE_PATTERN = (rf"(?iUd){WS}+(?:(?:{_alt(ROUTE_WHOLE_WORDS)})\b|{_alt(ROUTE_PREFIXES)}"
                 rf"|(?:{_alt(RELEASE_WORDS)}).release).*")
SALT_PATTERN = rf"(?iUd){WS}+(?:{_alt(SALT_WORDS)})\b.*"
PUNCT_PATTERN = "(?U)[" + re.escape(TRAILING_PUNCT) + "]+$"


def strip_ws(c: Column) -> Column:
    """Remove outer white space, tabs and no-break spaces included.

    A character-set trim, not a regular expression, so it stays cheap in
    generated code.
    """
    return F.btrim(c, F.lit(WS_CHARS))


def clean_name(c: Column) -> Column:
    """Lower-case and strip outer white space; inner white space is kept."""
    return strip_ws(F.lower(c))


def strip_dose(c: Column) -> Column:
    """Cut from the first "white space, number, unit" to the end."""
    return F.regexp_replace(c, DOSE_PATTERN, "")


def strip_route(c: Column) -> Column:
    """Cut from the first route, form or release word that follows white space."""
    return F.regexp_replace(c, ROUTE_PATTERN, "")


def strip_salt(c: Column) -> Column:
    """Cut from the first salt or hydrate word that follows white space."""
    return F.regexp_replace(c, SALT_PATTERN, "")


def core_name(c: Column) -> Column:
    """Dose, route, form and salt words removed, then trailing punctuation."""
    s = strip_ws(c)
    s = strip_ws(strip_dose(s))
    s = strip_ws(strip_route(s))
    s = strip_ws(strip_salt(s))
    return strip_ws(F.regexp_replace(s, PUNCT_PATTERN, ""))


def first_word(c: Column) -> Column:
    """The text before the first white space (the whole text if none)."""
    return F.regexp_extract(strip_ws(c), rf"(?U)^([^\s\x1c-\x1f]*)", 1)


def name_prefix(c: Column, n: int = 3) -> Column:
    """The first ``n`` characters (the whole text if shorter)."""
    return F.substring(c, 1, n)


def token_sort(c: Column) -> Column:
    """Split on white space, sort the tokens by code point and join with one space."""
    tokens = F.split(strip_ws(c), rf"(?U){WS}+")
    tokens = F.filter(tokens, lambda t: t != F.lit(""))
    return F.array_join(F.array_sort(tokens), " ")


def canonical_id(c: Column) -> Column:
    """Ids written as numbers lose a decimal part ('580452.0' -> '580452').

    Text of digits, optionally followed by '.' and more digits, becomes its
    integer part; any other text is returned unchanged.
    """
    numeric = c.rlike(r"^[0-9]+(\.[0-9]+)?$")
    integer_part = F.regexp_extract(c, r"^([0-9]+)", 1)
    as_number = integer_part.try_cast("decimal(38,0)").cast("string")
    return F.when(numeric, F.coalesce(as_number, integer_part)).otherwise(c)
