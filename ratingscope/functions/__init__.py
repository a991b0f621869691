"""Column expressions shared by the jobs: time parsing, rating and category rules, text tokens."""
