"""Reading and writing raw and processed data."""
