"""DataFrame -> DataFrame steps: current corpus, tokens, counts, ranking, checks and merges."""
