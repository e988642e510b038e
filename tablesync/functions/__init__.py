"""functions of tablesync."""
