"""A dimensional warehouse for electric-vehicle charging sessions, built on Spark."""

from chargemart.session import build_session
from chargemart.sources.tables import read_staging, read_star
from chargemart.sources.warehouse import Warehouse
from chargemart.star import Star

__all__ = ["Star", "Warehouse", "build_session", "read_staging", "read_star"]
