"""Column expressions shared by the jobs: text-number checks and JSON access."""
