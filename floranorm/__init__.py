"""floranorm: standardise scientific plant names in large species checklists on Spark.

The library cleans free-text names, matches them against a taxonomic backbone table
(exactly, within a bounded edit distance, by authorship or at genus level), resolves
synonyms, grades every match for automatic use or manual review, joins the results back
to every record and reports on coverage and score distributions. Every step is a
DataFrame transformation, so Catalyst plans it and the cluster runs it.

Layout:

* ``functions``  Column expressions (cleaning, name parsing, grading, scores).
* ``sources``    Readers and writers (Parquet tables, delimited checklists, uploads).
* ``operators``  DataFrame operators (distinct names, matching joins, synonyms, reports).
* ``plans``      End-to-end jobs built from the operators.
* ``streaming``  Structured Streaming jobs over arriving records.
* ``jobs``       One function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
