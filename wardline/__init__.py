"""Reports, integrity checks, write jobs, streams and models for a hospital network, on Apache Spark."""

from wardline.session import build_session
from wardline.sources.tables import Tables
from wardline.sources.warehouse import Warehouse, read_tables

__all__ = ["Tables", "Warehouse", "build_session", "read_tables"]
