"""Table sources and sinks: exports, the store and landing zones."""
