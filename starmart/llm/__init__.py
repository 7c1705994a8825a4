"""Text preprocessing for LLM training: extraction, filtering, near-duplicate removal, tokenization and packing."""
