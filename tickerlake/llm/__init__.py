"""Training-data operators: selection, deduplication, mixing, indexing and packing of text corpora."""
