"""Sinks that write events to archives, message tables, collectors and restricted stores."""
