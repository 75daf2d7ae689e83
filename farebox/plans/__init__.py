"""The trip study: audit checks, load rules, cleaning, analyses and file handling."""
