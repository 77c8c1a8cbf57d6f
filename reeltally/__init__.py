"""Daily reporting and analytics for a film-rental chain, as PySpark jobs."""

from reeltally.session import build_session
from reeltally.sources.shop import Shop
from reeltally.sources.tables import read_table

__all__ = ["Shop", "build_session", "read_table"]
