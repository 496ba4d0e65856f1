"""Column expressions shared by the jobs: number reading, text formatting, key folding."""
