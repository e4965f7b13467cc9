"""Column expressions shared by the jobs: clocks, text rules, JSON fields, ids."""
