"""Batch jobs for the loan feed. Each takes its inputs and outputs as arguments."""
