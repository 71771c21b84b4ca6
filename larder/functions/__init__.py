"""Column expressions shared by the jobs: JSON, timestamps, money and tiers."""
