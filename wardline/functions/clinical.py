"""Clinical reference data and the expressions that classify stays.

Age brackets, ICD-9 diagnosis categories, patient segments and the diabetes
drug list are kept as plain data; the column expressions are generated from
it, so a rule change is a data change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 23 diabetes drug columns of an encounter extract, in delivery order.
# Column names use '_' where the drug name has '-'.
DRUG_COLUMNS = (
    "metformin", "repaglinide", "nateglinide", "chlorpropamide", "glimepiride",
    "acetohexamide", "glipizide", "glyburide", "tolbutamide", "pioglitazone",
    "rosiglitazone", "acarbose", "miglitol", "troglitazone", "tolazamide", "examide",
    "citoglipton", "insulin", "glyburide_metformin", "glipizide_metformin",
    "glimepiride_pioglitazone", "metformin_rosiglitazone", "metformin_pioglitazone",
)


def medication_name(column_name: str) -> str:
    """Drug name as reported: the column name with '-' for '_'."""
    return column_name.replace("_", "-")


# Ten-year age brackets as delivered, with their midpoint and broad age group:
# (label, midpoint, group).  Any other text, NULL included, is not a bracket.
AGE_BRACKETS = (
    ("[0-10)", 5, "Young"),
    ("[10-20)", 15, "Young"),
    ("[20-30)", 25, "Young"),
    ("[30-40)", 35, "Middle"),
    ("[40-50)", 45, "Middle"),
    ("[50-60)", 55, "Middle"),
    ("[60-70)", 65, "Senior"),
    ("[70-80)", 75, "Senior"),
    ("[80-90)", 85, "Elderly"),
    ("[90-100)", 95, "Elderly"),
)
AGE_GROUPS = ("Young", "Middle", "Senior", "Elderly", "Unknown")


def age_midpoint(bracket: Column) -> Column:
    """Midpoint of an exact bracket label, else NULL (labels are matched, never parsed)."""
    return reduce(lambda acc, b: acc.when(bracket == b[0], F.lit(b[1])),
                  AGE_BRACKETS[1:], F.when(bracket == AGE_BRACKETS[0][0], F.lit(AGE_BRACKETS[0][1]))).cast("int")


def age_group(bracket: Column) -> Column:
    """Broad age group of an exact bracket label, else 'Unknown' (NULL included)."""
    expr = None
    for group in AGE_GROUPS[:-1]:
        labels = [b[0] for b in AGE_BRACKETS if b[2] == group]
        cond = bracket.isin(*labels)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit("Unknown"))


# ICD-9 diagnosis categories (Strack et al., BioMed Research International,
# 2014): name, range label, clinical description, display order, and the
# inclusive ranges of the numeric code root that fall in the category.
# 'Other' takes V and E codes, unmatched roots and missing codes.
CATEGORY_CATALOG = (
    ("Circulatory", "390-459, 785",
     "Diseases of the circulatory system: heart disease, hypertension, vascular disorders", 1,
     ((390, 459), (785, 785))),
    ("Respiratory", "460-519, 786",
     "Diseases of the respiratory system: pneumonia, COPD, asthma, respiratory failure", 2,
     ((460, 519), (786, 786))),
    ("Digestive", "520-579, 787",
     "Diseases of the digestive system: gastritis, ulcers, liver disease, GI bleeding", 3,
     ((520, 579), (787, 787))),
    ("Diabetes", "250.xx",
     "Diabetes mellitus and its complications (all subcategories)", 4,
     ((250, 250),)),
    ("Injury", "800-999",
     "Injuries and poisonings: fractures, wounds, complications of medical care", 5,
     ((800, 999),)),
    ("Musculoskeletal", "710-739",
     "Diseases of the musculoskeletal system: arthritis, back disorders, joint disease", 6,
     ((710, 739),)),
    ("Genitourinary", "580-629, 788",
     "Diseases of the genitourinary system: kidney disease, UTI, urinary tract disorders", 7,
     ((580, 629), (788, 788))),
    ("Neoplasms", "140-239",
     "Neoplasms (cancers): malignant, benign, and uncertain-behavior tumors", 8,
     ((140, 239),)),
    ("Other", "V-codes, E-codes, unclassified",
     "Supplementary classifications, external causes, and unclassified diagnoses", 9,
     ()),
)
CATEGORY_NAMES = tuple(c[0] for c in CATEGORY_CATALOG)

CATALOG_SCHEMA = T.StructType([
    T.StructField("category_name", T.StringType(), False),
    T.StructField("icd9_range", T.StringType(), False),
    T.StructField("clinical_description", T.StringType(), False),
    T.StructField("display_order", T.IntegerType(), False),
])


def category_catalog(spark: SparkSession) -> DataFrame:
    """The nine categories as a 9-row relation (a local relation, never scanned)."""
    return spark.createDataFrame([c[:4] for c in CATEGORY_CATALOG], CATALOG_SCHEMA)


def icd9_code_type(code: Column) -> Column:
    """'V' or 'E' for codes starting with that upper-case letter, else 'N'."""
    return (F.when(code.startswith("V"), F.lit("V"))
            .when(code.startswith("E"), F.lit("E"))
            .otherwise(F.lit("N")))


def _code_root_text(code: Column) -> Column:
    return F.split_part(code, F.lit("."), F.lit(1))


def is_malformed_icd9(code: Column) -> Column:
    """True for a non-NULL code that is neither V/E nor digits before its first dot."""
    return (~code.startswith("V") & ~code.startswith("E")
            & ~_code_root_text(code).rlike("^[0-9]+$"))


def icd9_integer(code: Column) -> Column:
    """Numeric root of an N code ('038.9' gives 38); NULL for V, E and NULL codes.

    A code whose text before the first dot is not a whole number stops the job
    with an error rather than being filed under 'Other'.
    """
    root = _code_root_text(code)
    checked = F.when(root.rlike("^[0-9]+$"), root).otherwise(
        F.raise_error(F.concat(F.lit("malformed ICD-9 code: '"), code, F.lit("'"))))
    return F.when(code.isNotNull() & ~code.startswith("V") & ~code.startswith("E"),
                  checked.cast("int"))


# Every category range lies within 0..999, so classification is a lookup in a
# table of 1000 entries generated from the ranges above (root -> display order).
ROOT_LIMIT = 1000


def _order_by_root() -> list[int]:
    other = CATEGORY_CATALOG[-1][3]
    table = [other] * ROOT_LIMIT
    for _name, _label, _desc, order, ranges in CATEGORY_CATALOG:
        for lo, hi in ranges:
            for root in range(lo, hi + 1):
                table[root] = order
    return table


_ORDER_BY_ROOT = _order_by_root()


def icd9_category_order(root: Column) -> Column:
    """Display order (1..9) of the category of a numeric code root; 9 ('Other') when NULL or unmatched.

    The root is looked up in a constant table rather than tested against each
    range, so it is evaluated once however many rules there are.
    """
    table = F.array(*[F.lit(o) for o in _ORDER_BY_ROOT])
    other = F.lit(CATEGORY_CATALOG[-1][3])
    inside = (root >= 0) & (root < ROOT_LIMIT)
    return F.coalesce(F.when(inside, F.element_at(table, root + 1)), other)


def category_name(order: Column) -> Column:
    """Category name for a display order 1..9."""
    return F.element_at(F.array(*[F.lit(c[0]) for c in CATEGORY_CATALOG]), order)


def icd9_category(root: Column) -> Column:
    """Category of a numeric code root by inclusive ranges; NULL or unmatched is 'Other'."""
    return category_name(icd9_category_order(root))


# Patient segments by lifetime encounter count: (label, lowest count, highest count).
PATIENT_SEGMENTS = (
    ("Single-encounter", 1, 1),
    ("Repeat (2-5)", 2, 5),
    ("Frequent (6-10)", 6, 10),
    ("Very Frequent (10+)", 11, None),
)


def patient_segment(encounters: Column) -> Column:
    """Segment label for a lifetime encounter count (11 and more is 'Very Frequent (10+)')."""
    expr = None
    for label, lo, hi in PATIENT_SEGMENTS[:-1]:
        cond = encounters.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(PATIENT_SEGMENTS[-1][0]))
