"""operators of tablesync."""
