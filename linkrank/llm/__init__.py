"""Corpus preparation for language-model training, as Spark jobs over text tables.

Each module holds one operator on DataFrames and, below it, the job that runs
the operator over a folder of tables, ``fn(spark, data_dir)``.  Texts are always
processed whole.  Models are fitted on bounded samples of labelled rows where
the docstring says so; corpus statistics always cover every row.
"""
