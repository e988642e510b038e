"""streaming of tablesync."""
