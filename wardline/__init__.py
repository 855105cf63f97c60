"""wardline: a Spark-native warehouse for diabetic inpatient readmission analysis.

Raw encounter extracts and sectioned lookup files go in; cleaned staging
views, an encounter fact, patient and diagnosis-category dimensions, data
quality reports and readmission analyses come out.  Every model is a
``DataFrame -> DataFrame`` function built from Spark's built-in expressions,
so Catalyst prunes, pushes down and code-generates the whole pipeline and the
same code runs on a laptop or a cluster.

Packages:

* ``wardline.functions``  scalar column expressions (null tokens, flags, exact
  rates, age brackets, ICD-9 classification) and the clinical reference data.
* ``wardline.sources``    table scans, text-line CSV and sectioned-file loaders,
  and the stored-table writer.
* ``wardline.operators``  reusable relational operators (unpivots, latest row
  per key, rate rollups, data-quality checks, skew-safe sequencing).
* ``wardline.plans``      the models and analyses, each with a job function that
  takes ``(spark, folder)`` and returns a DataFrame.
* ``wardline.streaming``  Structured Streaming versions of the loaders and marts.
"""

__version__ = "0.1.0"
