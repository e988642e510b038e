"""plans of tablesync."""
