"""Shared DuckDB SQL fragments for the reference queries kept beside each job.

The reference queries restate each job's result in plain SQL over the
landed tables, registered as views under their own names, so that tests
can compare the Spark plan with an independent formulation.
"""

# White space for stripping, as an RE2 class: ASCII white space, the four
# separators U+001C..U+001F, and Unicode white space.
WS = (r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
      r"\x{202f}\x{205f}\x{3000}]")


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def clean(x: str) -> str:
    return strip(f"lower({x})")


def valid_id(x: str) -> str:
    s = strip(x)
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]+(\\.0*)?') "
            f"THEN TRY_CAST(regexp_extract({s}, '^([0-9]+)', 1) AS BIGINT) END)")


def number(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, ' *[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)? *') "
            f"THEN TRY_CAST(trim({x}) AS DOUBLE) END)")


def archive_year(a: str = "archive") -> str:
    return (f"TRY_CAST(substr(list_filter(string_split(regexp_replace({a}, '\\.zip$', ''), '_'), "
            f"lambda t: regexp_matches(t, '^[0-9]{{4}}'))[1], 1, 4) AS INTEGER)")


def current_era(a: str = "archive") -> str:
    y = archive_year(a)
    return f"({y} IS NULL OR {y} >= 2014)"


def quarter(a: str = "archive") -> str:
    return f"upper(regexp_extract({a}, '^faers_ascii_(.*)\\.zip$', 1))"
