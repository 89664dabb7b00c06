"""Text preprocessing for LLM training: filtering, deduplication, scanning, tokenization and sequence packing."""
