"""sources of tablesync."""
