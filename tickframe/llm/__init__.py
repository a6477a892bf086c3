"""Operators that prepare text corpora for language-model training: archives,
extraction, filtering, deduplication, decontamination, private data, mixing,
token counts and vector search. Nothing else in the library depends on them."""
