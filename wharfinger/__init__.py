"""Turns recurring vendor feeds into clean, versioned tables with Apache Spark."""

from wharfinger.run import Run
from wharfinger.session import build_session
from wharfinger.sinks.warehouse import Warehouse
from wharfinger.sources.landing import LandingTable

__all__ = ["LandingTable", "Run", "Warehouse", "build_session"]
