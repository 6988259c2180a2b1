"""Per-site title classifiers, used as a fallback once the LLM budget is exhausted."""
