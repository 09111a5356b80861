"""Writers that are safe to retry after an interruption."""
