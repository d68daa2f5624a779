"""Batch jobs, organized into one package per subject area.

Each package contains modules of DataFrame transformations and a `queries` module that applies them
to the tables in a data directory. A `.sql` file named after a query defines the same result in
plain SQL.
"""
