"""Column-level helpers: lenient parsing and bucketed scans."""
