"""Column-level building blocks: text cleaning, tokens, time parts."""
