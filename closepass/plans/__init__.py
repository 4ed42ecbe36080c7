"""Jobs: each reads a folder of tables and composes operators into one plan."""
