"""Training-corpus operators: quality filtering, near-duplicates, personal data and secrets, mixing, packing, scoring, archives."""
