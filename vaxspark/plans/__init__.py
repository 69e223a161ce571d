"""End-to-end jobs and entry points over a folder of landed tables."""
