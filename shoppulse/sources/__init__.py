"""Feed schemas and readers for tables, text files and streams."""
