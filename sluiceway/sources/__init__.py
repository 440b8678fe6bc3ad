"""Read and write files, catalog tables, databases and external stores."""
