"""I/O for file systems, stored tables, source files and relational databases."""
