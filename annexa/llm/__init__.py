"""Training-data preparation: quality rules, duplicates, mixing, tokenizers, pages and archives."""
