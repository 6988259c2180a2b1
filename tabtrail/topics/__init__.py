"""Per-site topic discovery, refinement and labelling with a language model."""
