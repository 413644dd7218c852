"""Preparing large text corpora for language-model training.

Each module holds one operator over DataFrames: near-duplicate detection for
embeddings and documents, subword encoding, token counts, source mixing,
secret and personal-data scans, quality scoring and rules, URL filtering,
spelling variants, sequence packing and token alignment.
Nothing else in the library imports this package.
"""
