"""Column expressions for JSON fields, JSON text, timestamps, IP addresses and attribute lists."""
