"""I/O for directories, CSV files, raw copies, datasets, job tables and the message log."""
