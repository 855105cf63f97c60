"""Schema of a delivered encounter extract: the 50 attributes of a hospital stay."""

from __future__ import annotations

from pyspark.sql import types as T

from wardline.functions.clinical import DRUG_COLUMNS

_INT, _LONG, _STR = T.IntegerType(), T.LongType(), T.StringType()

# The 50 delivered attributes in source order, named in lower case with '_' for '-'.
ENCOUNTER_ATTRIBUTES = (
    [("encounter_id", _LONG), ("patient_nbr", _LONG), ("race", _STR), ("gender", _STR),
     ("age", _STR), ("weight", _STR), ("admission_type_id", _INT),
     ("discharge_disposition_id", _INT), ("admission_source_id", _INT),
     ("time_in_hospital", _INT), ("payer_code", _STR), ("medical_specialty", _STR),
     ("num_lab_procedures", _INT), ("num_procedures", _INT), ("num_medications", _INT),
     ("number_outpatient", _INT), ("number_emergency", _INT), ("number_inpatient", _INT),
     ("diag_1", _STR), ("diag_2", _STR), ("diag_3", _STR), ("number_diagnoses", _INT),
     ("max_glu_serum", _STR), ("a1cresult", _STR)]
    + [(d, _STR) for d in DRUG_COLUMNS]
    + [("change", _STR), ("diabetesmed", _STR), ("readmitted", _STR)]
)
ATTRIBUTE_NAMES = tuple(n for n, _ in ENCOUNTER_ATTRIBUTES)

EXTRACT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in ENCOUNTER_ATTRIBUTES]
    + [T.StructField("delivery_id", _LONG, True)]
)
EXTRACT_COLUMNS = tuple(f.name for f in EXTRACT_SCHEMA.fields)
