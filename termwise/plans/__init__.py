"""Enrollment jobs, with one package per subject area.

In each package, the modules define DataFrame transformations, ``queries`` exposes them as functions
of ``(spark, data_dir)``, and ``sql`` contains the equivalent reference SQL for testing.
"""
