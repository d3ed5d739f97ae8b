"""DataFrame operators: decoding, loading, auditing and planning."""
