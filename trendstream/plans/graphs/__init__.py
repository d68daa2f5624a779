"""Jobs that analyse the click graphs of topics and pages."""
