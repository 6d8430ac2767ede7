"""Preparation of text corpora for language-model training, as Spark jobs.

Language identification, document fingerprints, personal data, boilerplate lines,
sequence packing, licence scans, near duplicates, benchmark contamination, chat
formatting and URL filtering. ``floranorm.llm.jobs`` has one function per job.
"""
