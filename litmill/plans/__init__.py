"""Runnable jobs: each reads the named input tables under a folder and returns its result."""
