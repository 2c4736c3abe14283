"""Schema definitions and readers for table directories, archive shards, CSV dumps and databases."""
