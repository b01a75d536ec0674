"""Jobs that write or maintain tables. Each is safe to rerun after an interruption."""
