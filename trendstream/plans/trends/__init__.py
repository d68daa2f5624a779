"""Hourly and daily topic and traffic trends."""
