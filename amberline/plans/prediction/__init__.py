"""Benchmark, peer group and forecast models trained on the fact tables."""
