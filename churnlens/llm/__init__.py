"""Text-corpus operators: cleaning, deduplication, filtering and packing of training documents."""
