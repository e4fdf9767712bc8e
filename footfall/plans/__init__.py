"""Runnable jobs and named reports over a folder of input tables."""
