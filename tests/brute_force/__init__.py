"""Brute-force, pure Python reference implementations of the jobs that share no code with the library.

Each function takes a `Tables` and returns the expected rows for the job of the same name.
"""
