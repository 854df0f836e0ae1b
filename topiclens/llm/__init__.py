"""Operators that prepare text corpora for language-model training: sampling,
sharding, toxicity, deduplication, decontamination, archives and extraction."""
