"""closepass: Spark jobs that turn a date-keyed feed of asteroid close
approaches into clean, keyed tables and data-quality reports."""
