"""End-to-end batch jobs: preprocessing, training and diagnosis."""
