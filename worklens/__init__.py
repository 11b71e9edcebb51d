"""Load, audit and report on work-tracking data (projects, tasks, people, time) with Spark."""

from worklens.settings import Settings
from worklens.sources.tables import Tables
from worklens.storage.warehouse import Warehouse

__all__ = ["Settings", "Tables", "Warehouse"]
