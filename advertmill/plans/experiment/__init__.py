"""The message experiment: arm assignment, randomization checks and treatment effect estimation."""
