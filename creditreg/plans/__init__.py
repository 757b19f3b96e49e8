"""Runnable jobs: each reads the register's tables from a folder and returns a DataFrame."""
