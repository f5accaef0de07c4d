"""Spark jobs that turn raw second-hand fashion marketplace data into listings and price reports."""

__version__ = "0.1.0"
