"""Audience analytics: user profiles, topic transitions and retention."""
