"""Reading and writing the snapshot tables."""
