"""Readers that convert landing tables, archives and paginated endpoints to raw payload rows."""
