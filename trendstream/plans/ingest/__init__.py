"""Jobs that ingest raw records and log files into typed, date-partitioned tables and maintain them."""
