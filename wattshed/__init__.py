"""Spark jobs that measure how much electricity demand solar and wind cover, and when."""

from wattshed.dataset import Dataset
from wattshed.session import build_session
from wattshed.settings import Period, Settings, Thresholds

__all__ = ["Dataset", "Period", "Settings", "Thresholds", "build_session"]
