"""Building blocks for the reference SQL kept beside each model.

The reference SQL states, in portable SQL over the source tables registered
as views under their own names, what a model returns.  Tests run it on an
embedded engine and compare with the Spark result.
"""

from __future__ import annotations

from wardline.functions.clinical import AGE_BRACKETS, CATEGORY_CATALOG, DRUG_COLUMNS, PATIENT_SEGMENTS
from wardline.functions.nulls import NULL_TOKENS
from wardline.sources.schema import ENCOUNTER_ATTRIBUTES

TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def clean(col: str) -> str:
    """SQL for a text column with null tokens read as NULL."""
    return f"case when {col} in ({TOKENS_SQL}) then null else {col} end"


def missing(col: str) -> str:
    """SQL that is true when a text column is NULL or a null token."""
    return f"({col} is null or {col} in ({TOKENS_SQL}))"


def rate(num: str, den: str, multiplier: int = 100) -> str:
    """Half-up rounding to 2 places of multiplier * num / den for non-negative num; NULL when den is 0."""
    k = 200 * multiplier
    return (f"cast(case when {den} > 0 then (cast({k} as bigint) * {num} + {den}) // (2 * {den}) end as double) / 100")


def age_midpoint(col: str) -> str:
    return "case " + " ".join(f"when {col} = '{b}' then {m}" for b, m, _ in AGE_BRACKETS) + " end"


def age_group(col: str) -> str:
    parts = []
    for g in ("Young", "Middle", "Senior", "Elderly"):
        labels = ", ".join(f"'{b}'" for b, _, grp in AGE_BRACKETS if grp == g)
        parts.append(f"when {col} in ({labels}) then '{g}'")
    return "case " + " ".join(parts) + " else 'Unknown' end"


def code_type(col: str) -> str:
    return f"case when {col} like 'V%' then 'V' when {col} like 'E%' then 'E' else 'N' end"


def code_root(col: str) -> str:
    return (f"case when {col} is not null and {col} not like 'V%' and {col} not like 'E%' "
            f"then cast(split_part({col}, '.', 1) as integer) end")


def category(root: str) -> str:
    parts = []
    for name, _l, _d, _o, ranges in CATEGORY_CATALOG:
        if ranges:
            cond = " or ".join(f"{root} between {lo} and {hi}" for lo, hi in ranges)
            parts.append(f"when {cond} then '{name}'")
    return "case " + " ".join(parts) + " else 'Other' end"


def segment(col: str) -> str:
    parts = [f"when {col} between {lo} and {hi} then '{label}'" for label, lo, hi in PATIENT_SEGMENTS[:-1]]
    return "case " + " ".join(parts) + f" else '{PATIENT_SEGMENTS[-1][0]}' end"


def catalog_values() -> str:
    rows = ", ".join(
        "('{}', '{}', '{}', {})".format(n, l, d.replace("'", "''"), o) for n, l, d, o, _ in CATALOG_ROWS)
    return f"(values {rows}) as c(category_name, icd9_range, clinical_description, display_order)"


CATALOG_ROWS = CATEGORY_CATALOG
DRUGS = DRUG_COLUMNS
TEXT_ATTRIBUTES = tuple(n for n, t in ENCOUNTER_ATTRIBUTES if t.simpleString() == "string")
