"""DataFrame operators for parsing, timing and findings, and the skew-safe primitives they use."""
