"""Column expressions for impact items: sources, dates, codes and measures.

All helpers return ``pyspark.sql.Column`` values built from Spark's built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for a missing country or hazard code and for a missing impact type.
UNKNOWN = "unknown"

# Source used for landed page files whose name starts with '_' (the crawl
# wrote the desinventar pages without their prefix).
UNNAMED_SOURCE = "desinventar"

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.  Anything else is not a quantity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Category prefixes (case-sensitive) rolled up into one category each.
CATEGORY_ROLLUP = [
    (("adult", "children"), "people_disag"),
    (("houses", "buildings"), "structures"),
    (("livestock", "animals", "cattle"), "animals"),
]

# Alternative roll-up where every person group counts as people.
PEOPLE_PREFIXES = ("adult", "children", "men", "women")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def source_from_file_name(file_name) -> Column:
    """Source = file name up to its first '_'; a leading '_' means desinventar."""
    name = col_of(file_name)
    return F.when(name.startswith("_"), F.lit(UNNAMED_SOURCE)).otherwise(F.substring_index(name, "_", 1))


def corr_id_date(corr_id) -> Column:
    """Date from the first run of eight digits in a correlation id (yyyyMMdd).

    Impossible dates (month 13, 30 February, year 0000) give null.
    """
    digits = F.regexp_extract(col_of(corr_id), r"([0-9]{8})", 1)
    return F.when(
        (F.length(digits) == 8) & (F.substring(digits, 1, 4) != "0000"),
        F.try_to_date(digits, "yyyyMMdd"),
    )


def last_code(codes) -> Column:
    """Last element of a code list; 'unknown' for a null or empty list."""
    arr = col_of(codes)
    return F.when(F.coalesce(F.size(arr), F.lit(-1)) > 0, F.element_at(arr, -1)).otherwise(F.lit(UNKNOWN))


def _prefix_chain(category: Column, rules, default: Column) -> Column:
    expr = None
    for prefixes, target in rules:
        cond = None
        for p in prefixes:
            c = category.startswith(p)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(default)


def rolled_category(category) -> Column:
    """Category with person groups, structures and animals rolled up."""
    cat = F.coalesce(col_of(category), F.lit(""))
    return _prefix_chain(cat, CATEGORY_ROLLUP, cat)


def people_category(category) -> Column:
    """Category where adult, children, men and women prefixes become 'people'."""
    cat = F.coalesce(col_of(category), F.lit(""))
    return _prefix_chain(cat, [(PEOPLE_PREFIXES, "people")], cat)


def impact_type(detail_type, category) -> Column:
    """Raw impact type: (type or 'unknown') + '_' + rolled category."""
    return F.concat(F.coalesce(col_of(detail_type), F.lit(UNKNOWN)), F.lit("_"), rolled_category(category))


def impact_label(raw_type) -> Column:
    """Displayed impact type: every '_' becomes a space (no trimming)."""
    return F.translate(col_of(raw_type), "_", " ")


def quantity(value) -> Column:
    """Numeric quantity of a detail value: trimmed decimal text, else null.

    Text such as '46d', 'approx. 13', '' or 'NaN' gives null.
    """
    text = F.trim(col_of(value))
    num = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(num), num)


def trunc_toward_zero(x) -> Column:
    """Drop the fraction of a double, toward zero, without overflow."""
    v = col_of(x)
    return F.when(F.isnan(v) | (F.abs(v) == float("inf")), v).otherwise(v - v % F.lit(1.0) + F.lit(0.0))
