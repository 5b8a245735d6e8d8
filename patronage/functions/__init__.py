"""Column expressions shared by the jobs: text cleaning, exact rounding, calendar arithmetic."""
