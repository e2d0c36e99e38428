"""Preparation of text corpora for language-model training: quality and toxicity scores, URL
verdicts, duplicate removal, fingerprints, source mixing, sharding, packing and vector search."""
