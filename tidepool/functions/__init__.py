"""Column and SQL-expression builders: tokens, UTF-8 text, JSON fields and city-share remarks."""
