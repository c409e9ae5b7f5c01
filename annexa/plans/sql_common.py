"""SQL fragments shared by the reference SQL of the jobs (DuckDB dialect)."""

# The observations table with NaN values read as null.
NAN_SAFE_OBS = """(SELECT * REPLACE (CASE WHEN isnan(value) THEN NULL ELSE value END AS value)
                   FROM observations)"""

# The white space that ``strip`` removes, as a regex class (see annexa.functions.text).
_WS = (
    "[\\x{9}-\\x{d}\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)

# Numbers as the sheets and CSV files write them (see annexa.functions.text).
NUMERIC_RE = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_sql(expr: str) -> str:
    """SQL removing leading and trailing white space from ``expr``."""
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"
