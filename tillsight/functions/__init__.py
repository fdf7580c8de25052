"""Column-level building blocks: measures, parsers and distribution functions."""
