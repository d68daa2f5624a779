"""Dashboard counts and reports, their backing tables, and historical replays."""
