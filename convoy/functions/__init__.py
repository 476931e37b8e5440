"""Column-level functions: text clean-up, parsers, validation rules and report rendering."""
