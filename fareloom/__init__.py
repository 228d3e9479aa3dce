"""Fareloom: collect, clean, explore and model flight fares on Apache Spark."""

from fareloom.session import build_session

__all__ = ["build_session"]
__version__ = "0.1.0"
