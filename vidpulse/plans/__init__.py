"""Jobs that read and write the lake, and the named queries over the project's tables."""
