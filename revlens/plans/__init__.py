"""The analyses and end-to-end jobs, each a lazy DataFrame plan over prepared tables."""
