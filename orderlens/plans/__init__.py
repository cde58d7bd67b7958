"""Report operators: each builds one lazy DataFrame from the input tables.

Every report has an operator taking a ``Tables`` bundle and explicit
parameters, and a ``*_job(spark, root)`` function that reads the extracts
under ``root`` and runs the operator with the parameters of its scheduled run.
"""
