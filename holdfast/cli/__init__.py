"""Command-line interface. Each command is a function whose parameters define its CLI options."""
