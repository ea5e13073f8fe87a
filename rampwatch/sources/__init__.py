"""Feed readers and result writers for any file system that Spark supports."""
