"""Readmission analyses over the encounter fact and the staged stays.

Rollups are single aggregations with partial aggregation.  Analyses over
overlapping groups (any-position categories, category pairs, drugs) use one
pass of conditional sums instead of exploding every stay into one row per
group; only the small aggregated row is reshaped.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.clinical import (
    AGE_GROUPS,
    CATEGORY_CATALOG,
    CATEGORY_NAMES,
    DRUG_COLUMNS,
    category_catalog,
    icd9_category_order,
    icd9_code_type,
    icd9_integer,
    is_malformed_icd9,
    medication_name,
)
from wardline.functions.flags import flag, rate_pct
from wardline.functions.nulls import NULL_TOKENS, null_if_token
from wardline.operators.rates import READMIT, conditional_rates, readmission_rates, with_rate
from wardline.plans import sqltext as _q
from wardline.plans.intermediate import INT_ICD9_GROUPED_SQL, int_icd9_grouped
from wardline.plans.marts import DIM_PATIENT_SQL, FCT_ENCOUNTER_SQL, dim_patient, fact_from_folder
from wardline.plans.staging import (
    DIAGNOSIS_COLUMNS,
    STG_DIAGNOSES_SQL,
    STG_ENCOUNTERS_SQL,
    STG_MEDICATIONS_SQL,
    extract,
    medication_status,
    stg_diagnoses,
    stg_encounters,
)

# ---------------------------------------------------------------- simple rollups of the fact

SIMPLE_ROLLUPS = {
    "readmission_by_age_group": ["age_group"],
    "readmission_by_race_gender": ["race", "gender"],
    "readmission_by_specialty": ["medical_specialty"],
    "readmission_by_payer": ["payer_code"],
    "readmission_by_length_of_stay": ["length_of_stay_days"],
    "readmission_by_prior_inpatient": ["num_inpatient_prior_year"],
    "readmission_by_a1c_and_change": ["a1c_result", "medication_changed_flag"],
    "readmission_by_glucose_serum": ["max_glucose_serum"],
    "risk_flag_combinations": ["high_utilizer_flag", "long_stay_flag", "complex_case_flag"],
}


def _rollup_job(keys):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return readmission_rates(fact_from_folder(spark, folder), keys)
    return job


def readmission_by_age_group_job(spark, folder):
    """Thirty-day readmission by broad age group."""
    return _rollup_job(SIMPLE_ROLLUPS["readmission_by_age_group"])(spark, folder)


def readmission_by_race_gender_job(spark, folder):
    """Thirty-day readmission by race and gender as recorded on each stay."""
    return _rollup_job(SIMPLE_ROLLUPS["readmission_by_race_gender"])(spark, folder)


def readmission_by_specialty_job(spark, folder):
    """Thirty-day readmission by admitting specialty, compared exactly as delivered."""
    return _rollup_job(SIMPLE_ROLLUPS["readmission_by_specialty"])(spark, folder)


def readmission_by_payer_job(spark, folder):
    """Thirty-day readmission by payer code."""
    return _rollup_job(SIMPLE_ROLLUPS["readmission_by_payer"])(spark, folder)


def readmission_by_length_of_stay_job(spark, folder):
    """Thirty-day readmission by length of stay in days."""
    return _rollup_job(SIMPLE_ROLLUPS["readmission_by_length_of_stay"])(spark, folder)


def readmission_by_prior_inpatient_job(spark, folder):
    """Thirty-day readmission by inpatient visits in the prior year."""
    return _rollup_job(SIMPLE_ROLLUPS["readmission_by_prior_inpatient"])(spark, folder)


def readmission_by_a1c_and_change_job(spark, folder):
    """Thirty-day readmission by HbA1c result and medication change."""
    return _rollup_job(SIMPLE_ROLLUPS["readmission_by_a1c_and_change"])(spark, folder)


def readmission_by_glucose_serum_job(spark, folder):
    """Thirty-day readmission by maximum glucose serum result."""
    return _rollup_job(SIMPLE_ROLLUPS["readmission_by_glucose_serum"])(spark, folder)


def risk_flag_combinations_job(spark, folder):
    """Thirty-day readmission per combination of the three risk flags."""
    return _rollup_job(SIMPLE_ROLLUPS["risk_flag_combinations"])(spark, folder)


def _rollup_sql(keys):
    cols = ", ".join(keys)
    return f"""
with fct as ({FCT_ENCOUNTER_SQL})
select {cols}, count(*) as encounters, cast(sum(readmitted_30d_flag) as bigint) as readmissions_30d,
  {_q.rate('sum(readmitted_30d_flag)', 'count(*)')} as readmission_rate_30d_pct
from fct group by {cols}
"""


READMISSION_BY_AGE_GROUP_SQL = _rollup_sql(SIMPLE_ROLLUPS["readmission_by_age_group"])
READMISSION_BY_RACE_GENDER_SQL = _rollup_sql(SIMPLE_ROLLUPS["readmission_by_race_gender"])
READMISSION_BY_SPECIALTY_SQL = _rollup_sql(SIMPLE_ROLLUPS["readmission_by_specialty"])
READMISSION_BY_PAYER_SQL = _rollup_sql(SIMPLE_ROLLUPS["readmission_by_payer"])
READMISSION_BY_LENGTH_OF_STAY_SQL = _rollup_sql(SIMPLE_ROLLUPS["readmission_by_length_of_stay"])
READMISSION_BY_PRIOR_INPATIENT_SQL = _rollup_sql(SIMPLE_ROLLUPS["readmission_by_prior_inpatient"])
READMISSION_BY_A1C_AND_CHANGE_SQL = _rollup_sql(SIMPLE_ROLLUPS["readmission_by_a1c_and_change"])
READMISSION_BY_GLUCOSE_SERUM_SQL = _rollup_sql(SIMPLE_ROLLUPS["readmission_by_glucose_serum"])
RISK_FLAG_COMBINATIONS_SQL = _rollup_sql(SIMPLE_ROLLUPS["risk_flag_combinations"])


# ---------------------------------------------------------------- patient segments

def readmission_by_patient_segment(patients: DataFrame) -> DataFrame:
    """Patients, stays and 30-day readmission rate per patient encounter segment."""
    agg = patients.groupBy("patient_encounter_segment").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("total_encounters").cast("long").alias("encounters"),
        F.sum("total_readmissions_30d").cast("long").alias("readmissions_30d"),
    )
    return with_rate(agg)


def readmission_by_patient_segment_job(spark, folder):
    return readmission_by_patient_segment(dim_patient(fact_from_folder(spark, folder)))


READMISSION_BY_PATIENT_SEGMENT_SQL = f"""
with p as ({DIM_PATIENT_SQL})
select patient_encounter_segment, count(*) as patients,
  cast(sum(total_encounters) as bigint) as encounters, cast(sum(total_readmissions_30d) as bigint) as readmissions_30d,
  {_q.rate('sum(total_readmissions_30d)', 'sum(total_encounters)')} as readmission_rate_30d_pct
from p group by 1
"""


# ---------------------------------------------------------------- categories at any position

def _bit(order):
    """``1 << order`` for an integer column."""
    return F.call_function("shiftleft", F.lit(1), order)


def category_sets(stg: DataFrame) -> DataFrame:
    """Per stay: the 30-day flag, the category order (1..9) of each recorded diagnosis, and
    ``mask``, a bit set of the categories coded at any position (bit k for order k)."""
    roots = stg.select(READMIT, *[F.col(c).isNotNull().alias(f"_has{i}") for i, c in enumerate(DIAGNOSIS_COLUMNS, 1)],
                       *[icd9_integer(F.col(c)).alias(f"_root{i}") for i, c in enumerate(DIAGNOSIS_COLUMNS, 1)])
    orders = roots.select(READMIT, *[
        F.when(F.col(f"_has{i}"), icd9_category_order(F.col(f"_root{i}"))).alias(f"_cat{i}")
        for i in range(1, len(DIAGNOSIS_COLUMNS) + 1)])
    bits = [F.coalesce(_bit(F.col(f"_cat{i}")), F.lit(0)) for i in range(1, len(DIAGNOSIS_COLUMNS) + 1)]
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    return orders.withColumn("mask", mask)


def _by_category_set(stg: DataFrame) -> DataFrame:
    """Stays and 30-day readmissions per distinct category set (at most 2^9 groups)."""
    return category_sets(stg).groupBy("mask").agg(
        F.count(F.lit(1)).alias("n"), F.sum(READMIT).cast("long").alias("r"))


def readmission_by_any_category(stg: DataFrame) -> DataFrame:
    """Thirty-day readmission per category coded at any of the three positions (all nine rows).

    Stays are first counted per category set, a few hundred groups at most;
    each category then sums the sets that contain it, so a stay counts once
    per category however many of its codes fall in it.
    """
    sets = _by_category_set(stg)
    orders = F.array(*[F.lit(c[3]) for c in CATEGORY_CATALOG])
    per_category = (sets.select(F.explode(F.filter(orders, lambda k: F.col("mask").bitwiseAND(_bit(k)) != 0))
                                .alias("display_order"), "n", "r")
                    .groupBy("display_order").agg(F.sum("n").alias("encounters"), F.sum("r").alias("readmissions_30d")))
    catalog = category_catalog(stg.sparkSession).select("category_name", "display_order")
    joined = catalog.join(F.broadcast(per_category), "display_order", "left")
    return with_rate(joined.select(
        "category_name",
        F.coalesce("encounters", F.lit(0)).cast("long").alias("encounters"),
        F.coalesce("readmissions_30d", F.lit(0)).cast("long").alias("readmissions_30d")))


def readmission_by_any_category_job(spark, folder):
    return readmission_by_any_category(stg_encounters(extract(spark, folder)))


def _category_set_sql() -> str:
    cats = " union all ".join(
        f"select encounter_id, readmitted_30d_flag, rid, {_q.category(_q.code_root(c))} as category "
        f"from s where {c} is not null" for c in DIAGNOSIS_COLUMNS)
    return f"""
s as (select *, row_number() over () as rid from ({STG_ENCOUNTERS_SQL})),
sets as (select distinct rid, readmitted_30d_flag, category from ({cats}))"""


READMISSION_BY_ANY_CATEGORY_SQL = f"""
with {_category_set_sql()}
select c.category_name, count(sets.rid) as encounters,
  cast(coalesce(sum(sets.readmitted_30d_flag), 0) as bigint) as readmissions_30d,
  {_q.rate('coalesce(sum(sets.readmitted_30d_flag), 0)', 'count(sets.rid)')} as readmission_rate_30d_pct
from {_q.catalog_values()} left join sets on sets.category = c.category_name
group by c.category_name
"""


def comorbidity_category_pairs(stg: DataFrame) -> DataFrame:
    """Thirty-day readmission for each pair of different categories coded together on a stay.

    Stays are counted per category set first; each of the 36 possible pairs
    then sums the sets holding both, and pairs that never co-occur are dropped.
    """
    by_order = {c[3]: c[0] for c in CATEGORY_CATALOG}
    pairs = sorted(combinations(sorted(CATEGORY_NAMES), 2))
    order_of = {name: order for order, name in by_order.items()}
    structs = F.array(*[F.struct(F.lit(a).alias("category_a"), F.lit(b).alias("category_b"),
                                 F.lit((1 << order_of[a]) | (1 << order_of[b])).alias("bits")) for a, b in pairs])
    sets = _by_category_set(stg)
    held = sets.select(F.explode(F.filter(structs, lambda p: F.col("mask").bitwiseAND(p["bits"]) == p["bits"]))
                       .alias("p"), "n", "r")
    agg = held.groupBy(F.col("p.category_a").alias("category_a"), F.col("p.category_b").alias("category_b")).agg(
        F.sum("n").cast("long").alias("encounters"), F.sum("r").cast("long").alias("readmissions_30d"))
    return with_rate(agg)


def comorbidity_category_pairs_job(spark, folder):
    return comorbidity_category_pairs(stg_encounters(extract(spark, folder)))


COMORBIDITY_CATEGORY_PAIRS_SQL = f"""
with {_category_set_sql()}
select a.category as category_a, b.category as category_b, count(*) as encounters,
  cast(sum(a.readmitted_30d_flag) as bigint) as readmissions_30d,
  {_q.rate('sum(a.readmitted_30d_flag)', 'count(*)')} as readmission_rate_30d_pct
from sets a join sets b on a.rid = b.rid and a.category < b.category
group by 1, 2
"""


def diabetes_position_rates(stg: DataFrame) -> DataFrame:
    """Thirty-day readmission by the first position coding diabetes (0 when none does)."""
    diabetes = next(c[3] for c in CATEGORY_CATALOG if c[0] == "Diabetes")
    expr = None
    for i in range(1, len(DIAGNOSIS_COLUMNS) + 1):
        cond = F.col(f"_cat{i}") == diabetes
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    cats = category_sets(stg)
    return readmission_rates(cats.withColumn("diabetes_position", expr.otherwise(F.lit(0))), ["diabetes_position"])


def diabetes_position_rates_job(spark, folder):
    return diabetes_position_rates(stg_encounters(extract(spark, folder)))


DIABETES_POSITION_RATES_SQL = f"""
with s as ({STG_ENCOUNTERS_SQL}),
p as (select readmitted_30d_flag,
  case when diagnosis_1_icd9 is not null and {_q.category(_q.code_root('diagnosis_1_icd9'))} = 'Diabetes' then 1
       when diagnosis_2_icd9 is not null and {_q.category(_q.code_root('diagnosis_2_icd9'))} = 'Diabetes' then 2
       when diagnosis_3_icd9 is not null and {_q.category(_q.code_root('diagnosis_3_icd9'))} = 'Diabetes' then 3
       else 0 end as diabetes_position from s)
select diabetes_position, count(*) as encounters, cast(sum(readmitted_30d_flag) as bigint) as readmissions_30d,
  {_q.rate('sum(readmitted_30d_flag)', 'count(*)')} as readmission_rate_30d_pct
from p group by 1
"""


# ---------------------------------------------------------------- codes

def top_primary_icd9_codes(fct: DataFrame, k: int = 20) -> DataFrame:
    """Primary codes with fewer than ``k`` codes strictly more frequent (ties at the boundary kept).

    The boundary count comes from a distributed top-k (``limit`` after
    ``orderBy`` keeps ``k`` rows per task) used as a scalar subquery, so the
    aggregated codes are never ranked in a single task.
    """
    agg = readmission_rates(fct.where(F.col("primary_diagnosis_icd9").isNotNull()),
                            ["primary_diagnosis_icd9", "primary_diagnosis_category"])
    boundary = agg.orderBy(F.desc("encounters")).limit(k).agg(F.min("encounters"))
    return agg.where(F.col("encounters") >= boundary.scalar())


def top_primary_icd9_codes_job(spark, folder):
    return top_primary_icd9_codes(fact_from_folder(spark, folder))


TOP_PRIMARY_ICD9_CODES_SQL = f"""
with fct as ({FCT_ENCOUNTER_SQL}),
agg as (select primary_diagnosis_icd9, primary_diagnosis_category, count(*) as encounters,
  cast(sum(readmitted_30d_flag) as bigint) as readmissions_30d,
  {_q.rate('sum(readmitted_30d_flag)', 'count(*)')} as readmission_rate_30d_pct
  from fct where primary_diagnosis_icd9 is not null group by 1, 2)
select * from agg a where (select count(*) from agg b where b.encounters > a.encounters) < 20
"""


def icd9_code_dictionary(grouped: DataFrame) -> DataFrame:
    """Every distinct code with its type, root, category and use per position."""
    pos = F.col("diagnosis_position")
    counts = grouped.groupBy("icd9_code").agg(
        *[F.count_if(pos == i).alias(f"n_position_{i}") for i in (1, 2, 3)],
        F.first("code_type").alias("code_type"),
        F.first("icd9_integer").alias("icd9_integer"),
        F.first("diagnosis_category").alias("diagnosis_category"),
    )
    return counts.select("icd9_code", "code_type", "icd9_integer", "diagnosis_category",
                         "n_position_1", "n_position_2", "n_position_3")


def icd9_code_dictionary_job(spark, folder):
    return icd9_code_dictionary(int_icd9_grouped(stg_diagnoses(stg_encounters(extract(spark, folder)))))


ICD9_CODE_DICTIONARY_SQL = f"""
with g as ({INT_ICD9_GROUPED_SQL})
select icd9_code, any_value(code_type) as code_type, any_value(icd9_integer) as icd9_integer,
  any_value(diagnosis_category) as diagnosis_category,
  count(*) filter (where diagnosis_position = 1) as n_position_1,
  count(*) filter (where diagnosis_position = 2) as n_position_2,
  count(*) filter (where diagnosis_position = 3) as n_position_3
from g group by icd9_code
"""


def malformed_icd9_codes(diagnoses: DataFrame) -> DataFrame:
    """Codes the classification cannot read, with their rows and distinct stays."""
    return (diagnoses.where(is_malformed_icd9(F.col("icd9_code")))
            .groupBy("icd9_code")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("encounter_id").alias("encounters")))


def malformed_icd9_codes_job(spark, folder):
    return malformed_icd9_codes(stg_diagnoses(stg_encounters(extract(spark, folder))))


MALFORMED_ICD9_CODES_SQL = f"""
with d as ({STG_DIAGNOSES_SQL})
select icd9_code, count(*) as n, count(distinct encounter_id) as encounters
from d
where icd9_code not like 'V%' and icd9_code not like 'E%'
  and not regexp_full_match(split_part(icd9_code, '.', 1), '[0-9]+')
group by icd9_code
"""


# ---------------------------------------------------------------- multidimensional views

CUBE_DIMENSIONS = ("primary_diagnosis_category", "age_group", "gender")


def readmission_cube_category_age_gender(fct: DataFrame) -> DataFrame:
    """Every combination and subtotal of category, age group and gender (a ``CUBE``)."""
    cube = fct.cube(*CUBE_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum(READMIT).cast("long").alias("readmissions_30d"),
        *[(F.grouping(d) == 1).alias(f"_all_{d}") for d in CUBE_DIMENSIONS],
    )
    return with_rate(cube).select(
        *CUBE_DIMENSIONS,
        F.col("_all_primary_diagnosis_category").alias("all_category"),
        F.col("_all_age_group").alias("all_age_group"),
        F.col("_all_gender").alias("all_gender"),
        "encounters", "readmissions_30d", "readmission_rate_30d_pct")


def readmission_cube_category_age_gender_job(spark, folder):
    return readmission_cube_category_age_gender(fact_from_folder(spark, folder))


READMISSION_CUBE_CATEGORY_AGE_GENDER_SQL = f"""
with fct as ({FCT_ENCOUNTER_SQL})
select primary_diagnosis_category, age_group, gender,
  grouping(primary_diagnosis_category) = 1 as all_category, grouping(age_group) = 1 as all_age_group,
  grouping(gender) = 1 as all_gender,
  count(*) as encounters, cast(sum(readmitted_30d_flag) as bigint) as readmissions_30d,
  {_q.rate('sum(readmitted_30d_flag)', 'count(*)')} as readmission_rate_30d_pct
from fct group by cube (primary_diagnosis_category, age_group, gender)
"""


def readmission_pivot_category_by_age(fct: DataFrame) -> DataFrame:
    """Rate per category (all nine rows) with one column per age group."""
    pivot = (fct.groupBy(F.col("primary_diagnosis_category").alias("category_name"))
             .pivot("age_group", list(AGE_GROUPS))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(READMIT).alias("r")))
    catalog = category_catalog(fct.sparkSession)
    joined = catalog.join(F.broadcast(pivot), "category_name", "left")
    return joined.select(
        "category_name",
        *[rate_pct(F.col(f"{g}_r"), F.col(f"{g}_n")).alias(f"rate_{g.lower()}") for g in AGE_GROUPS])


def readmission_pivot_category_by_age_job(spark, folder):
    return readmission_pivot_category_by_age(fact_from_folder(spark, folder))


READMISSION_PIVOT_CATEGORY_BY_AGE_SQL = f"""
with fct as ({FCT_ENCOUNTER_SQL})
select c.category_name,
""" + ",\n".join(
    f"  {_q.rate(f'sum(f.readmitted_30d_flag) filter (where f.age_group = {chr(39)}{g}{chr(39)})', f'count(f.encounter_id) filter (where f.age_group = {chr(39)}{g}{chr(39)})')} as rate_{g.lower()}"
    for g in AGE_GROUPS) + f"""
from {_q.catalog_values()} left join fct f on f.primary_diagnosis_category = c.category_name
group by c.category_name
"""


def age_sex_standardized_category_rates(fct: DataFrame) -> DataFrame:
    """Indirectly age- and sex-standardized 30-day readmission per primary category.

    The fact is aggregated once to (category, age group, gender) cells; strata
    rates, expected counts and the overall rate are computed from those few
    cells.  ``expected`` = sum over a category's stays of their stratum rate.
    """
    cells = fct.groupBy("primary_diagnosis_category", "age_group", "gender").agg(
        F.count(F.lit(1)).alias("n"), F.sum(READMIT).cast("long").alias("s"))
    strata = cells.groupBy("age_group", "gender").agg(F.sum("n").alias("sn"), F.sum("s").alias("ss"))
    joined = cells.join(strata, (cells.age_group == strata.age_group) & cells.gender.eqNullSafe(strata.gender))
    per_category = joined.groupBy("primary_diagnosis_category").agg(
        F.sum("s").cast("long").alias("observed"),
        F.sum(F.col("n") * (F.col("ss") / F.col("sn"))).alias("expected"),
        F.sum("n").alias("_n"),
    )
    everything = Window.partitionBy()  # at most nine category rows
    overall = F.sum("observed").over(everything) / F.sum("_n").over(everything)
    oe = F.col("observed") / F.nullif(F.col("expected"), F.lit(0.0))
    return per_category.select(
        "primary_diagnosis_category", "observed", "expected",
        oe.alias("oe_ratio"), (oe * F.lit(100.0) * overall).alias("adjusted_rate_pct"))


def age_sex_standardized_category_rates_job(spark, folder):
    return age_sex_standardized_category_rates(fact_from_folder(spark, folder))


AGE_SEX_STANDARDIZED_CATEGORY_RATES_SQL = f"""
with fct as ({FCT_ENCOUNTER_SQL}),
strata as (select age_group, gender, avg(readmitted_30d_flag::double) as stratum_rate
           from fct group by 1, 2),
scored as (select f.*, s.stratum_rate from fct f
           join strata s on f.age_group = s.age_group and f.gender is not distinct from s.gender),
overall as (select avg(readmitted_30d_flag::double) as rate from fct),
per_cat as (select primary_diagnosis_category, cast(sum(readmitted_30d_flag) as bigint) as observed,
            sum(stratum_rate) as expected from scored group by 1)
select primary_diagnosis_category, observed, expected,
  observed / nullif(expected, 0) as oe_ratio,
  observed / nullif(expected, 0) * 100 * (select rate from overall) as adjusted_rate_pct
from per_cat
"""


# ---------------------------------------------------------------- medications

def _extract_with_outcome(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("encounter_id").isNotNull()).withColumn(
        READMIT, flag(F.col("readmitted") == "<30"))


def readmission_by_medication(raw: DataFrame) -> DataFrame:
    """Thirty-day readmission among stays on each drug (all 23; NULL status counts as on)."""
    rows = _extract_with_outcome(raw)
    members = {medication_name(d): ~F.coalesce(F.col(d) == "No", F.lit(False)) for d in DRUG_COLUMNS}
    return conditional_rates(rows, members, "medication_name")


def readmission_by_medication_job(spark, folder):
    return readmission_by_medication(extract(spark, folder))


READMISSION_BY_MEDICATION_SQL = "\nunion all\n".join(
    f"""select '{medication_name(d)}' as medication_name,
  count(*) filter (where {d} is distinct from 'No') as encounters,
  count(*) filter (where {d} is distinct from 'No' and readmitted = '<30') as readmissions_30d,
  {_q.rate(f"count(*) filter (where {d} is distinct from 'No' and readmitted = '<30')", f"count(*) filter (where {d} is distinct from 'No')")} as readmission_rate_30d_pct
from encounter_extract where encounter_id is not null"""
    for d in DRUG_COLUMNS)


def readmission_by_dose_change(raw: DataFrame) -> DataFrame:
    """Thirty-day readmission per drug and dose status that occurs (NULL status is a value)."""
    rows = _extract_with_outcome(raw)
    status = medication_status(rows, keys=("encounter_id", READMIT))
    return readmission_rates(status, ["medication_name", "dose_status"])


def readmission_by_dose_change_job(spark, folder):
    return readmission_by_dose_change(extract(spark, folder))


READMISSION_BY_DOSE_CHANGE_SQL = "\nunion all\n".join(
    f"""select '{medication_name(d)}' as medication_name, {_q.clean(d)} as dose_status, count(*) as encounters,
  count(*) filter (where readmitted = '<30') as readmissions_30d,
  {_q.rate("count(*) filter (where readmitted = '<30')", "count(*)")} as readmission_rate_30d_pct
from encounter_extract where encounter_id is not null group by 2"""
    for d in DRUG_COLUMNS)


def medication_burden_per_encounter(raw: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Per extract row: drugs on, drugs with a dose change, raised and lowered (row-wise sums)."""
    statuses = [null_if_token(F.col(d), tokens) for d in DRUG_COLUMNS]

    def total(exprs):
        out = exprs[0]
        for e in exprs[1:]:
            out = out + e
        return out.cast("int")

    return raw.select(
        "encounter_id",
        total([F.when(s == "No", F.lit(0)).otherwise(F.lit(1)) for s in statuses]).alias("drugs_on"),
        total([flag(s.isin("Up", "Down")) for s in statuses]).alias("drugs_changed"),
        total([flag(s == "Up") for s in statuses]).alias("drugs_up"),
        total([flag(s == "Down") for s in statuses]).alias("drugs_down"),
    )


def medication_burden_per_encounter_job(spark, folder):
    return medication_burden_per_encounter(extract(spark, folder))


MEDICATION_BURDEN_PER_ENCOUNTER_SQL = "select encounter_id,\n" + ",\n".join(
    "  cast(" + " + ".join(expr.format(c=_q.clean(d)) for d in DRUG_COLUMNS) + f" as integer) as {name}"
    for name, expr in [
        ("drugs_on", "(case when {c} = 'No' then 0 else 1 end)"),
        ("drugs_changed", "(case when {c} in ('Up', 'Down') then 1 else 0 end)"),
        ("drugs_up", "(case when {c} = 'Up' then 1 else 0 end)"),
        ("drugs_down", "(case when {c} = 'Down' then 1 else 0 end)"),
    ]) + "\nfrom encounter_extract"


STATUS_BUCKETS = (("rows_no", "No"), ("rows_steady", "Steady"), ("rows_up", "Up"), ("rows_down", "Down"))


def medication_status_counts(raw: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Rows per dose status for each drug column, in one pass of conditional counts."""
    sums = []
    for i, d in enumerate(DRUG_COLUMNS):
        s = null_if_token(F.col(d), tokens)
        known = [v for _, v in STATUS_BUCKETS]
        sums += [F.count_if(s == v).alias(f"{name}_{i}") for name, v in STATUS_BUCKETS]
        sums.append(F.count_if(s.isNull()).alias(f"rows_missing_{i}"))
        sums.append(F.count_if(~s.isin(*known)).alias(f"rows_other_{i}"))
    wide = raw.agg(*sums)
    names = [n for n, _ in STATUS_BUCKETS] + ["rows_missing", "rows_other"]
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(medication_name(d)).alias("medication_name"),
                 *[F.col(f"{n}_{i}").alias(n) for n in names])
        for i, d in enumerate(DRUG_COLUMNS)])))


def medication_status_counts_job(spark, folder):
    return medication_status_counts(extract(spark, folder))


MEDICATION_STATUS_COUNTS_SQL = f"""
with m as ({STG_MEDICATIONS_SQL})
select medication_name,
  count(*) filter (where dose_status = 'No') as rows_no,
  count(*) filter (where dose_status = 'Steady') as rows_steady,
  count(*) filter (where dose_status = 'Up') as rows_up,
  count(*) filter (where dose_status = 'Down') as rows_down,
  count(*) filter (where dose_status is null) as rows_missing,
  count(*) filter (where dose_status not in ('No', 'Steady', 'Up', 'Down')) as rows_other
from m group by 1
"""
