"""Models and analyses.

Each model is a ``DataFrame -> DataFrame`` function; each job function takes
``(spark, folder)``, reads the source tables from ``folder`` and returns the
result (storing it first where the job is a stored table).
"""
