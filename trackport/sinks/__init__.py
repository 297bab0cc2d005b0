"""Writers: exactly named CSV files and file-system helpers."""
