"""Column expressions for spreadsheet cells, headers and file names. All of them run inside the JVM."""
