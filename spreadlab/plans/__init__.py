"""The jobs: each is a plan over the stored tables, callable with DataFrames or
with ``(spark, folder)`` for an archive folder."""
