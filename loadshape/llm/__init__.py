"""Text corpus operators: cleaning, deduplicating, tokenising and packing documents for model training."""
