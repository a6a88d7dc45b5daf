"""End-to-end jobs: extraction of listing messages, layer refinement, and their entry points."""
