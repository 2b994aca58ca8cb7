"""LLM commentary for high-risk rows: prompt construction, model calls and reply parsing."""
