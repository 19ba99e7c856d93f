"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the job that applies it to a table
folder: near-duplicate documents, quality rules, address filters, benchmark
decontamination, repeated passages, source mixing, a quality classifier,
token counts, main-text extraction, secret scanning, shingle similarity,
vector codes and a filter audit.

Nothing else in the library imports this subpackage.
"""
